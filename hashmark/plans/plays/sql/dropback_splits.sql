-- uses: current_plays
SELECT season, posteam, down, count(*) AS plays, count(DISTINCT game_id) AS games,
    count(*) FILTER (dropback) AS dropbacks, avg(dropback::INT) AS dropback_rate,
    avg(yards_gained) FILTER (dropback) AS yards_per_dropback
FROM current_plays
WHERE play_type IN ('pass', 'run') AND posteam IS NOT NULL AND down IS NOT NULL
GROUP BY CUBE (season, posteam, down)
HAVING count(*) > 0
