WITH weeks AS (
    SELECT pfr_player_id, season, week, max(offense_pct) AS snap_share
    FROM game_snaps
    WHERE position IN ('QB', 'RB', 'WR', 'TE') AND pfr_player_id IS NOT NULL AND week IS NOT NULL
        AND offense_pct BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, count(*) OVER recent AS prior_weeks, avg(snap_share) OVER recent AS prior_share,
    coalesce(snap_share > max(snap_share) OVER earlier, false) AS season_high
FROM weeks
WINDOW recent AS (PARTITION BY pfr_player_id, season ORDER BY week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    earlier AS (PARTITION BY pfr_player_id, season ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
