-- uses: route_seasons
SELECT a.position, count(*) AS pairs,
    CASE WHEN pairs >= 3 THEN nullif(corr(a.yprr, b.yprr), 'NaN'::DOUBLE) END AS yprr_correlation,
    CASE WHEN pairs >= 3 THEN nullif(corr(a.target_rate, b.target_rate), 'NaN'::DOUBLE) END AS target_rate_correlation
FROM route_seasons a
JOIN route_seasons b ON b.gsis_id = a.gsis_id AND b.position = a.position AND b.season = a.season + 1
GROUP BY a.position
