WITH canonical AS (
    SELECT 'plays.receiver_player_id' AS source, receiver_player_id AS id, season FROM plays
    UNION ALL SELECT 'weekly_stats.player_id', player_id, season FROM weekly_stats
    UNION ALL SELECT 'opportunity.player_id', player_id, season FROM opportunity
), unknown AS (
    SELECT * FROM canonical ANTI JOIN player_master ON gsis_id = id
    UNION ALL
    SELECT 'game_snaps.pfr_player_id', pfr_player_id, season
    FROM game_snaps ANTI JOIN player_master ON pfr_id = pfr_player_id
)
SELECT source, id, count(*) AS row_count, min(season) AS first_season, max(season) AS last_season
FROM unknown
WHERE id IS NOT NULL
GROUP BY ALL
