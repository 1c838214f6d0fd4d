-- uses: current_lines, id_crosswalk
SELECT player_id, season, week, position, team, targets,
    if(isnan(fantasy_points_ppr), NULL, fantasy_points_ppr) AS fantasy_points_ppr,
    (
        SELECT max(s.offense_pct) FROM game_snaps s JOIN id_crosswalk x ON x.pfr_id = s.pfr_player_id
        WHERE x.gsis_id = l.player_id AND s.season = l.season AND s.week = l.week AND NOT isnan(s.offense_pct)
    ) AS offense_pct,
    (
        SELECT max(t.avg_separation) FROM tracking_receiving t
        WHERE t.player_gsis_id = l.player_id AND t.season = l.season AND t.week = l.week
            AND NOT isnan(t.avg_separation)
    ) AS avg_separation,
    (
        SELECT max(o.total_fantasy_points_exp) FROM opportunity o
        WHERE o.player_id = l.player_id AND o.season = l.season AND o.week = l.week AND o.model_version = 'latest'
            AND NOT isnan(o.total_fantasy_points_exp)
    ) AS expected_points
FROM current_lines l
WHERE position IN ('QB', 'RB', 'WR', 'TE')
