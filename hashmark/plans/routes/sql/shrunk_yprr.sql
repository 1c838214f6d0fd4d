-- uses: route_seasons
WITH pooled AS (
    SELECT *, sum(yards) OVER peers / sum(routes) OVER peers AS position_yprr
    FROM route_seasons
    WINDOW peers AS (PARTITION BY season, position)
), estimates AS (
    SELECT *, (yards + k * position_yprr) / (routes + k) AS estimate
    FROM (SELECT *, unnest([0, 25, 50, 100, 200, 400, 800, 1600]) AS k FROM pooled)
), losses AS (
    SELECT a.position, k, round(coalesce(sum(b.routes * pow(a.estimate - b.yprr, 2)), 0), 6) AS loss
    FROM estimates a
    LEFT JOIN route_seasons b ON b.gsis_id = a.gsis_id AND b.position = a.position AND b.season = a.season + 1
    GROUP BY ALL
)
SELECT gsis_id, position, season, routes, position_yprr, k AS prior_routes, estimate AS shrunk_yprr
FROM estimates
JOIN (SELECT position, first(k ORDER BY loss, k) AS k FROM losses GROUP BY position) USING (position, k)
