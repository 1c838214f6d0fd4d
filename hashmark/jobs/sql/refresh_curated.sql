-- uses: curated_seasons
WITH runs AS (
    SELECT unnest([2024, 2025]) AS season, *
    FROM (
        VALUES ('players', 16), ('player_stats', 28), ('snap_counts', 14), ('nextgen_stats', 18), ('ff_opportunity', 13)
    ) widths (table_id, column_count)
)
SELECT r.season, r.table_id, count(c.table_id) AS row_count, r.column_count
FROM runs r
LEFT JOIN curated_seasons c ON c.table_id = r.table_id AND coalesce(c.season, r.season) = r.season
GROUP BY ALL
