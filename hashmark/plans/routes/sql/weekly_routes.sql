-- uses: exact_weekly_routes
SELECT * REPLACE (routes::DOUBLE AS routes) FROM exact_weekly_routes
