-- uses: routes_run, receiving_production
SELECT season, gsis_id, player, position, team, games, routes_est, targets, receiving_yards,
    round_even(receiving_yards / routes_est * 1000, 0) / 1000 AS yprr_est,
    round_even(targets / routes_est * 1000, 0) / 1000 AS target_rate_est
FROM routes_run
JOIN receiving_production USING (season, gsis_id)
WHERE routes_est >= 50
