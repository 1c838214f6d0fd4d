SELECT *, coalesce(pass_attempt = 1 OR sack = 1, false) AS dropback
FROM plays
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY loaded_at DESC) = 1
