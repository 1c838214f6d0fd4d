-- uses: join_snaps_dropbacks, id_crosswalk
SELECT s.*, gsis_id FROM join_snaps_dropbacks s LEFT JOIN id_crosswalk ON pfr_id = pfr_player_id
