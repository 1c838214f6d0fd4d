SELECT * FROM game_snaps WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE')
