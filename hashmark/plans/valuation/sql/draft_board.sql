-- uses: auction_sheet, season_finishes, exact_weekly_routes
SELECT a.rank, a.player_id, a.player_name, a.position, a.auction_value, a.tier, f.points AS last_points,
    f.finish AS last_finish, r.routes AS last_routes, CASE WHEN r.routes >= 50 THEN r.yards / r.routes END AS last_yprr
FROM auction_sheet a
LEFT JOIN season_finishes f ON f.season = 2025 AND f.player_id = a.player_id AND f.position = a.position
LEFT JOIN (
    SELECT gsis_id, sum(routes)::DOUBLE AS routes, sum(receiving_yards) AS yards
    FROM exact_weekly_routes
    WHERE season = 2025
    GROUP BY gsis_id
) r ON r.gsis_id = a.player_id
