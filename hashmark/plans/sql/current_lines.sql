SELECT *
FROM weekly_stats
WHERE player_id IS NOT NULL AND week IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY loaded_at DESC) = 1
