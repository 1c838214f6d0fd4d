-- uses: current_plays
SELECT game_id, play_id, posteam, row_number() OVER offense AS play_number,
    avg(dropback::INT) OVER (offense ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS prior_dropback_rate
FROM current_plays
WHERE play_type IN ('pass', 'run') AND posteam IS NOT NULL AND play_time IS NOT NULL
WINDOW offense AS (PARTITION BY posteam ORDER BY play_time, game_id, play_id)
