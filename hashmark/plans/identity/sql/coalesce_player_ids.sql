-- uses: join_name_overrides, resolve_player_ids
SELECT c.* REPLACE (r.gsis_id AS gsis_id), r.method
FROM join_name_overrides c
JOIN resolve_player_ids r USING (sleeper_id)
