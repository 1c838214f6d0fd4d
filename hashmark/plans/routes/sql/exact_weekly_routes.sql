-- uses: snap_routes, current_lines
SELECT r.*, coalesce(l.targets, 0) AS targets, coalesce(l.receiving_yards, 0) AS receiving_yards
FROM (
    SELECT gsis_id, season, week, min(team) AS team, min(position) AS position, sum(routes) AS routes
    FROM snap_routes
    GROUP BY ALL
) r
LEFT JOIN current_lines l ON l.player_id = r.gsis_id AND l.season = r.season AND l.week = r.week
