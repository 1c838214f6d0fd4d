SELECT m.*, i.* EXCLUDE (gsis_id) RENAME (pfr_id AS pfr_id_dup, position AS position_dup)
FROM player_master m
LEFT JOIN platform_ids i ON i.gsis_id = m.gsis_id
