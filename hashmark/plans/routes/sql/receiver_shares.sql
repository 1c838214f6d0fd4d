SELECT season, week, team, game_id, pfr_player_id, player, position,
    coalesce(TRY_CAST(offense_pct AS DECIMAL(28, 6)), 0) AS share
FROM game_snaps
WHERE season BETWEEN 2012 AND 2025 AND position IN ('WR', 'TE', 'RB')
