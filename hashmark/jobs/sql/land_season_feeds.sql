SELECT feed, season, count(*) AS row_count, min(week) AS first_week, max(week) AS last_week
FROM (
    SELECT 'plays' AS feed, season, week FROM plays
    UNION ALL SELECT 'game_snaps', season, week FROM game_snaps
    UNION ALL SELECT 'weekly_stats', season, week FROM weekly_stats
    UNION ALL SELECT 'tracking_passing', season, week FROM tracking_passing
    UNION ALL SELECT 'tracking_receiving', season, week FROM tracking_receiving
    UNION ALL SELECT 'tracking_rushing', season, week FROM tracking_rushing
    UNION ALL SELECT 'opportunity', season, week FROM opportunity
)
WHERE season BETWEEN 2012 AND 2025
GROUP BY ALL
