-- uses: current_lines
WITH expectations AS (
    SELECT player_id, season, week, sum(TRY_CAST(total_fantasy_points_exp AS DECIMAL(28, 6))) AS expected
    FROM (SELECT DISTINCT * FROM opportunity WHERE model_version = 'latest')
    GROUP BY ALL
)
SELECT player_id, season, count(*) AS weeks, sum(actual)::DOUBLE AS actual_points,
    sum(expected)::DOUBLE AS expected_points, sum(actual - expected)::DOUBLE AS points_over_expected
FROM (SELECT *, TRY_CAST(fantasy_points_ppr AS DECIMAL(28, 6)) AS actual FROM current_lines)
JOIN expectations USING (player_id, season, week)
WHERE actual IS NOT NULL AND expected IS NOT NULL
GROUP BY player_id, season
