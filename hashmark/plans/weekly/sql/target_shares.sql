-- uses: current_lines
WITH lines AS (
    SELECT player_id, season, week, team, coalesce(targets, 0) AS targets, coalesce(receiving_air_yards, 0) AS air
    FROM current_lines
    WHERE team IS NOT NULL
)
SELECT player_id, season, week, team, targets, (sum(targets) OVER squad)::BIGINT AS team_targets,
    CASE WHEN team_targets > 0 THEN targets / team_targets END AS target_share,
    CASE WHEN sum(air) OVER squad > 0 THEN air / sum(air) OVER squad END AS air_yards_share,
    rank() OVER (squad ORDER BY targets DESC) AS team_rank
FROM lines
WINDOW squad AS (PARTITION BY season, week, team)
QUALIFY targets > 0
