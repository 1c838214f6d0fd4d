-- uses: join_name_position
SELECT sleeper_id, name, position,
    coalesce(m.gsis_id, matched_id, if(name = 'Tavrik Ondrelune', 'ONDRELUNE_2026', 'SL_' || sleeper_id)) AS gsis_id,
    CASE
        WHEN m.gsis_id IS NOT NULL THEN 'own'
        WHEN matched_id IS NOT NULL THEN 'matched'
        WHEN name = 'Tavrik Ondrelune' THEN 'override'
        ELSE 'synthetic'
    END AS method
FROM join_name_position m
