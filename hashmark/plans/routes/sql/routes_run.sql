-- uses: snap_routes
SELECT season, gsis_id, player, position, team, round_even(sum(routes)::DOUBLE, 0) AS routes_est,
    count(DISTINCT [game_id]) AS games
FROM snap_routes
GROUP BY ALL
