-- uses: current_plays, current_lines
WITH played AS (
    SELECT receiver_player_id AS player_id, season, week, count(*) AS play_targets,
        coalesce(sum(yards_gained) FILTER (complete_pass = 1), 0)::BIGINT AS play_yards
    FROM current_plays
    WHERE receiver_player_id IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT player_id, season, week, coalesce(targets, 0) AS stat_targets, coalesce(receiving_yards, 0) AS stat_yards
    FROM current_lines
)
SELECT *,
    CASE WHEN stat_targets IS NULL THEN 'only_plays' WHEN play_targets IS NULL THEN 'only_stats' ELSE 'different' END
        AS status
FROM played
FULL JOIN reported USING (player_id, season, week)
WHERE coalesce(play_targets, 0) <> coalesce(stat_targets, 0) OR coalesce(play_yards, 0) <> coalesce(stat_yards, 0)
