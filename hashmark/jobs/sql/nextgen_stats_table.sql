-- uses: union_mixed_schemas
SELECT * FROM union_mixed_schemas WHERE season = 2025 AND player_position IN ('QB', 'RB', 'WR', 'TE')
