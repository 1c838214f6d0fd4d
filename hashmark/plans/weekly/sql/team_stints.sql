WITH weeks AS (
    SELECT pfr_player_id, season, week, min(team) AS team,
        row_number() OVER (PARTITION BY pfr_player_id ORDER BY season, week) AS n
    FROM game_snaps
    WHERE pfr_player_id IS NOT NULL AND week IS NOT NULL AND team IS NOT NULL
    GROUP BY pfr_player_id, season, week
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY pfr_player_id, team ORDER BY n) AS run FROM weeks
)
SELECT pfr_player_id, (row_number() OVER career)::INT AS stint, team, arg_min(season, n) AS first_season,
    arg_min(week, n) AS first_week, arg_max(season, n) AS last_season, arg_max(week, n) AS last_week,
    count(*) AS weeks, lead(team) OVER career AS next_team
FROM runs
GROUP BY pfr_player_id, team, run
WINDOW career AS (PARTITION BY pfr_player_id ORDER BY min(n))
