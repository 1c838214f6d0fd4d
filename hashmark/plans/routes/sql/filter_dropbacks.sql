SELECT season, week, game_id, posteam AS team, play_id
FROM plays
WHERE season BETWEEN 2012 AND 2025 AND (pass_attempt = 1 OR sack = 1)
