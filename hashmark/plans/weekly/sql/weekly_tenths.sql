-- uses: delivered_tenths
SELECT * EXCLUDE (loaded_at)
FROM delivered_tenths
QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY loaded_at DESC) = 1
    AND position IN ('QB', 'RB', 'WR', 'TE')
