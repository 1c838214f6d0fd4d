-- uses: season_finishes
WITH born AS (
    SELECT gsis_id, year(arg_min(birth_date, src_order)) AS birth_year
    FROM player_master
    WHERE birth_date IS NOT NULL
    GROUP BY gsis_id
), pairs AS (
    SELECT a.position, a.points_per_week AS earlier, b.points_per_week AS later,
        [cutoff FOR cutoff IN [23, 26, 28, 30, 32, 99] IF a.season - birth_year <= cutoff][1] AS age_cutoff
    FROM season_finishes a
    JOIN season_finishes b ON b.player_id = a.player_id AND b.position = a.position AND b.season = a.season + 1
    JOIN born ON born.gsis_id = a.player_id
    WHERE a.weeks >= 3 AND b.weeks >= 3
)
SELECT position, age_cutoff, count(*) AS pairs, avg(earlier) AS mean_before, avg(later) AS mean_after,
    CASE WHEN mean_before > 0 THEN mean_after / mean_before END AS retention
FROM pairs
WHERE age_cutoff IS NOT NULL
GROUP BY position, age_cutoff
