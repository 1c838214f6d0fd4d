-- uses: join_name_position
SELECT *, CASE name WHEN 'Tavrik Ondrelune' THEN 'ONDRELUNE_2026' END AS override_id FROM join_name_position
