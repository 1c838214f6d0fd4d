-- The table and season of every row that a curated refresh of some season would store.
-- uses: players_table, union_mixed_schemas
SELECT table_id, season
FROM (
    SELECT 'players' AS table_id, NULL AS season, position FROM players_table
    UNION ALL SELECT 'player_stats', season, position FROM weekly_stats
    UNION ALL SELECT 'snap_counts', season, position FROM game_snaps
    UNION ALL SELECT 'nextgen_stats', season, player_position FROM union_mixed_schemas
    UNION ALL SELECT 'ff_opportunity', season, position FROM opportunity WHERE model_version = 'latest'
)
WHERE position IN ('QB', 'RB', 'WR', 'TE')
