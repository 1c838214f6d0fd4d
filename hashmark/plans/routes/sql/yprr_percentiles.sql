-- uses: refresh_yprr
SELECT season, gsis_id, player, position, team, yprr_est,
    count(*) OVER peer_group AS peers,
    rank() OVER (peer_group ORDER BY yprr_est DESC) AS yprr_rank,
    CASE WHEN peers > 1 THEN percent_rank() OVER (peer_group ORDER BY yprr_est) END AS percentile,
    sum(receiving_yards) OVER peer_group / sum(routes_est) OVER peer_group AS position_yprr
FROM refresh_yprr
WINDOW peer_group AS (PARTITION BY season, position)
