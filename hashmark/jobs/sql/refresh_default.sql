-- uses: players_table, player_stats_table, snap_counts_table, nextgen_stats_table, opportunity_table, refresh_yprr
SELECT 'players' AS table_id, count(*) AS row_count FROM players_table
UNION ALL SELECT 'player_stats', count(*) FROM player_stats_table
UNION ALL SELECT 'snap_counts', count(*) FROM snap_counts_table
UNION ALL SELECT 'nextgen_stats', count(*) FROM nextgen_stats_table
UNION ALL SELECT 'ff_opportunity', count(*) FROM opportunity_table
UNION ALL SELECT 'yprr_proxy', count(*) FROM refresh_yprr
