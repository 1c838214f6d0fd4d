SELECT pfr_id, gsis_id, display_name
FROM player_master
WHERE pfr_id IS NOT NULL AND gsis_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pfr_id ORDER BY gsis_id, display_name NULLS FIRST) = 1
