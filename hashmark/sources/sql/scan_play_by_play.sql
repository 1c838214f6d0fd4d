SELECT season, week, game_id, posteam, pass_attempt, sack FROM plays WHERE season BETWEEN 2012 AND 2025
