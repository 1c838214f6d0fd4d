WITH versions AS (
    SELECT player_id, season, week, position, direction,
        if(isnan(fantasy_points_ppr), NULL, fantasy_points_ppr) AS points
    FROM (SELECT *, unnest([1, -1]) AS direction FROM weekly_stats)
    WHERE player_id IS NOT NULL AND week IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY direction, player_id, season, week ORDER BY direction * epoch_us(loaded_at)
    ) = 1
), ranked AS (
    SELECT *,
        CASE WHEN position IN ('QB', 'RB', 'WR', 'TE') AND points IS NOT NULL
            THEN rank() OVER (PARTITION BY direction, season, week, position ORDER BY points DESC NULLS LAST)
        END AS rank
    FROM versions
)
SELECT player_id, season, week, f.points AS first_points, f.rank AS first_rank, l.points AS latest_points,
    l.rank AS latest_rank
FROM ranked f
JOIN ranked l USING (player_id, season, week)
WHERE f.direction = 1 AND l.direction = -1 AND (f.points IS DISTINCT FROM l.points OR f.rank IS DISTINCT FROM l.rank)
