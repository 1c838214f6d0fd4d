SELECT season, player_id AS gsis_id, sum(coalesce(targets, 0))::BIGINT AS targets,
    sum(coalesce(receiving_yards, 0))::BIGINT AS receiving_yards
FROM weekly_stats
WHERE season BETWEEN 2012 AND 2025
GROUP BY ALL
