-- uses: team_dropbacks, id_crosswalk
WITH snaps AS (
    SELECT *,
        (SELECT count(*) FROM team_dropbacks d WHERE d.season = s.season AND d.week = s.week AND d.team = s.team)
            AS games,
        EXISTS (SELECT 1 FROM id_crosswalk WHERE pfr_id = s.pfr_player_id) AS known
    FROM game_snaps s
    WHERE season BETWEEN 2012 AND 2025 AND position IN ('WR', 'TE', 'RB')
)
SELECT season, team,
    CASE
        WHEN games = 0 THEN 'no_dropbacks'
        WHEN NOT known THEN 'no_player_id'
        WHEN offense_pct IS NULL OR NOT isfinite(offense_pct) THEN 'no_share'
        WHEN games > 1 THEN 'several_games'
        ELSE 'clean'
    END AS outcome,
    count(*) AS snap_rows, count(DISTINCT pfr_player_id) AS players
FROM snaps
GROUP BY ALL
