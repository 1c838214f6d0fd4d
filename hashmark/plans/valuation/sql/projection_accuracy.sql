-- uses: score_stat_lines, resolve_player_ids, season_finishes
SELECT p.season, p.position, count(*) AS projected, count(points) AS matched,
    avg(proj_pts) FILTER (points IS NOT NULL) AS mean_projected, avg(points) AS mean_actual,
    avg(abs(proj_pts - points)) AS mean_abs_error,
    CASE WHEN count(points) >= 3 THEN nullif(corr(proj_pts, points), 'NaN'::DOUBLE) END AS correlation
FROM score_stat_lines p
JOIN resolve_player_ids i USING (sleeper_id)
LEFT JOIN season_finishes f ON f.season = p.season AND f.player_id = i.gsis_id AND f.position = p.position
WHERE proj_pts > 0
GROUP BY p.season, p.position
HAVING count(points) > 0
