WITH judged AS (
    SELECT game_id, season, week, team, pfr_player_id, offense_pct,
        CASE
            WHEN week IS NULL OR '' IN (coalesce(game_id, ''), coalesce(team, ''), coalesce(pfr_player_id, ''))
                THEN 'missing_key'
            WHEN offense_pct IS NULL OR isnan(offense_pct) THEN 'missing_share'
            WHEN offense_pct < 0 OR offense_pct > 1 THEN 'share_out_of_range'
            WHEN row_number() OVER (PARTITION BY s) > 1 THEN 'repeated'
        END AS reason
    FROM game_snaps s
)
SELECT * FROM judged WHERE reason IS NOT NULL
