-- uses: join_player_ids
SELECT * EXCLUDE (pfr_id_dup, position_dup) FROM join_player_ids
