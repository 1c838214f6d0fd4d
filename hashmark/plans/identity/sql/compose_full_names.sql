SELECT sleeper_id, gsis_id,
    regexp_replace(
        coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS name,
    position, team, age
FROM player_directory
WHERE position IN ('QB', 'RB', 'WR', 'TE')
