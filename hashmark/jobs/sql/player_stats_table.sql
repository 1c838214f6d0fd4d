WITH lines AS (
    SELECT * REPLACE (if(isnan(fantasy_points_ppr), NULL, fantasy_points_ppr) AS fantasy_points_ppr)
    FROM weekly_stats
    WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE')
)
SELECT *,
    CASE WHEN week IS NOT NULL AND fantasy_points_ppr IS NOT NULL
        THEN rank() OVER (PARTITION BY week, position ORDER BY fantasy_points_ppr DESC NULLS LAST)
    END::DOUBLE AS weekly_positional_rank
FROM lines
