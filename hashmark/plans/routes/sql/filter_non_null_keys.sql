SELECT gsis_id, pfr_id, display_name FROM player_master WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL
