SELECT sleeper_id, gsis_id, first_name, last_name, position, team, age,
    if(fantasy_positions IS NULL, NULL, coalesce(list_aggregate(fantasy_positions, 'string_agg', ','), '')) AS eligible,
    injury.status AS injury_status
FROM player_directory
