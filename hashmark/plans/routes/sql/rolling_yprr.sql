-- uses: exact_weekly_routes
SELECT gsis_id, season, week,
    (sum(routes) OVER recent)::DOUBLE AS routes_4w,
    (sum(receiving_yards) OVER recent)::BIGINT AS yards_4w,
    CASE WHEN routes_4w >= 50 THEN yards_4w / routes_4w END AS yprr_4w,
    (sum(routes) OVER career)::DOUBLE AS career_routes,
    (sum(receiving_yards) OVER career)::BIGINT AS career_yards,
    CASE WHEN career_routes >= 50 THEN career_yards / career_routes END AS career_yprr
FROM exact_weekly_routes
WINDOW recent AS (PARTITION BY gsis_id, season ORDER BY week RANGE BETWEEN 3 PRECEDING AND CURRENT ROW),
    career AS (PARTITION BY gsis_id ORDER BY season, week)
