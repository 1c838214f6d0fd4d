-- uses: join_routes_production
SELECT *, round_even(receiving_yards / nullif(routes_est, 0) * 1000, 0) / 1000 AS yprr_est,
    round_even(targets / nullif(routes_est, 0) * 1000, 0) / 1000 AS target_rate_est
FROM join_routes_production
