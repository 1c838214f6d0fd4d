-- uses: weekly_tenths
SELECT season, player_id, position, count(*) AS weeks, sum(tenths) / 10 AS points, avg(tenths) / 10 AS points_per_week,
    median(tenths / 10) AS median_points, stddev_samp(tenths / 10) AS stddev_points,
    rank() OVER (PARTITION BY season, position ORDER BY sum(tenths) DESC) AS finish
FROM weekly_tenths
WHERE season_type = 'REG'
GROUP BY season, player_id, position
