SELECT * FROM player_master WHERE position IN ('QB', 'RB', 'WR', 'TE')
