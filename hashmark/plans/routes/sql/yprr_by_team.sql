-- uses: exact_weekly_routes
WITH stints AS (
    SELECT season, gsis_id, team, count(*) OVER (PARTITION BY season, gsis_id) AS teams, count(*) AS weeks,
        sum(routes)::DOUBLE AS routes, sum(targets)::BIGINT AS targets, sum(receiving_yards)::BIGINT AS receiving_yards
    FROM exact_weekly_routes
    GROUP BY season, gsis_id, team
)
SELECT *, receiving_yards / routes AS yprr, targets / routes AS target_rate FROM stints WHERE routes >= 50
