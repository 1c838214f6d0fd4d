-- uses: exact_weekly_routes
SELECT *, yards / routes AS yprr, targets / routes AS target_rate
FROM (
    SELECT gsis_id, position, season, sum(routes)::DOUBLE AS routes, sum(targets) AS targets,
        sum(receiving_yards) AS yards
    FROM exact_weekly_routes
    GROUP BY ALL
)
WHERE routes >= 50
