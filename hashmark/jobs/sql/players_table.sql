SELECT m.*, i.registry_id, i.sleeper_id, i.media_id, i.name, i.team, i.draft_year
FROM player_master m
LEFT JOIN platform_ids i ON i.gsis_id = m.gsis_id
WHERE m.position IN ('QB', 'RB', 'WR', 'TE')
