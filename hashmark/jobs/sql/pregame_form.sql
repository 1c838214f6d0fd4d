-- uses: weekly_league_points, delivered_tenths
WITH kickoffs AS (
    SELECT season, week, team, min(play_time) AS kickoff
    FROM (SELECT season, week, unnest([posteam, defteam]) AS team, play_time FROM plays)
    GROUP BY ALL
), games AS (
    SELECT player_id, season, week, team, league_points, kickoff
    FROM weekly_league_points LEFT JOIN kickoffs USING (season, week, team)
), known AS (
    SELECT g.player_id, g.season, g.week, d.season AS known_season, d.week AS known_week, d.tenths
    FROM games g
    JOIN delivered_tenths d
        ON d.player_id = g.player_id AND d.loaded_at < g.kickoff AND (d.season, d.week) < (g.season, g.week)
    WINDOW versions AS (PARTITION BY g.player_id, g.season, g.week, d.season, d.week ORDER BY d.loaded_at DESC)
    QUALIFY row_number() OVER versions = 1 AND d.position IN ('QB', 'RB', 'WR', 'TE')
), aged AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id, season, week ORDER BY known_season DESC, known_week DESC) AS age
    FROM known
)
SELECT player_id, season, week, team, league_points, kickoff, count(tenths) AS career_weeks,
    count(tenths) FILTER (known_season = season) AS season_weeks,
    coalesce(sum(tenths) FILTER (known_season = season), 0) / 10 AS season_points,
    avg(tenths) FILTER (age <= 4) / 10 AS recent_points
FROM games LEFT JOIN aged USING (player_id, season, week)
GROUP BY ALL
