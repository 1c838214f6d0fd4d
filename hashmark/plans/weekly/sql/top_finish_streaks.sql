-- uses: ranked_lines
WITH finishes AS (
    SELECT *, week - 1 IS DISTINCT FROM lag(week) OVER (PARTITION BY player_id, season ORDER BY week) AS starts
    FROM ranked_lines
    WHERE 4 * rank <= peers
), streaks AS (
    SELECT *, max(week) FILTER (starts) OVER (PARTITION BY player_id, season ORDER BY week) AS first_week FROM finishes
)
SELECT player_id, season, first_week, max(week) AS last_week, count(*) AS weeks, min(rank) AS best_rank
FROM streaks
GROUP BY ALL
HAVING count(*) >= 2
