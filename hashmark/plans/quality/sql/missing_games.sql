SELECT season, game_id, coalesce(p.n, 0) AS play_rows, coalesce(s.n, 0) AS snap_rows,
    coalesce(o.n, 0) AS opportunity_rows
FROM (SELECT season, game_id, count(*) AS n FROM plays GROUP BY ALL) p
FULL JOIN (SELECT season, game_id, count(*) AS n FROM game_snaps GROUP BY ALL) s USING (season, game_id)
FULL JOIN (SELECT season, game_id, count(*) AS n FROM opportunity WHERE model_version = 'latest' GROUP BY ALL) o
    USING (season, game_id)
WHERE game_id IS NOT NULL AND (p.n IS NULL OR s.n IS NULL OR o.n IS NULL)
