SELECT player_id, season, week, position, score AS fantasy_points_ppr,
    CASE WHEN week IS NOT NULL AND score IS NOT NULL
        THEN rank() OVER (PARTITION BY season, week, position ORDER BY score DESC NULLS LAST)
    END::DOUBLE AS weekly_positional_rank
FROM (SELECT *, if(isnan(fantasy_points_ppr), NULL, fantasy_points_ppr) AS score FROM weekly_stats)
WHERE position IN ('QB', 'RB', 'WR', 'TE')
