-- uses: current_lines
SELECT player_id, season, week, position, fantasy_points_ppr,
    rank() OVER (peer_group ORDER BY fantasy_points_ppr DESC) AS rank, count(*) OVER peer_group AS peers
FROM current_lines
WHERE position IN ('QB', 'RB', 'WR', 'TE') AND NOT isnan(fantasy_points_ppr)
WINDOW peer_group AS (PARTITION BY season, week, position)
