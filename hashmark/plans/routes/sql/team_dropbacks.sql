SELECT season, week, game_id, posteam AS team, count(*) AS team_dropbacks
FROM plays
WHERE season BETWEEN 2012 AND 2025 AND (pass_attempt = 1 OR sack = 1)
GROUP BY ALL
