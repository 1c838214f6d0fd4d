-- uses: current_plays
SELECT game_id, drive, first(posteam ORDER BY play_id) AS posteam,
    first(yardline_100 ORDER BY play_id) AS start_yardline, count(*) AS plays, count(*) FILTER (dropback) AS dropbacks,
    sum(coalesce(yards_gained, 0))::BIGINT AS yards,
    last(
        CASE
            WHEN touchdown = 1 THEN 'touchdown'
            WHEN interception = 1 THEN 'interception'
            WHEN play_type IN ('punt', 'field_goal') THEN play_type
            ELSE 'other'
        END
        ORDER BY play_id
    ) AS outcome
FROM current_plays
WHERE drive IS NOT NULL AND play_type IN ('pass', 'run', 'punt', 'field_goal')
GROUP BY game_id, drive
