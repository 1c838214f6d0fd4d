WITH RECURSIVE id_rows AS (
    SELECT ['gsis:' || nullif(gsis_id, ''), 'pfr:' || nullif(pfr_id, ''), 'sleeper:' || nullif(sleeper_id, ''),
        'media:' || nullif(media_id, '')] AS ids
    FROM (
        SELECT gsis_id, pfr_id, sleeper_id, media_id FROM platform_ids
        UNION BY NAME SELECT gsis_id, pfr_id FROM player_master
        UNION BY NAME SELECT gsis_id, sleeper_id FROM player_directory
    )
), links AS (
    SELECT DISTINCT a, b
    FROM (SELECT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM id_rows))
    WHERE a IS NOT NULL AND b IS NOT NULL
), reachable AS (
    SELECT a, b FROM links
    UNION SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT split_part(a, ':', 1) AS id_system, substr(a, strpos(a, ':') + 1) AS id, min(b) AS cluster_id,
    count(*) AS cluster_size, count(*) FILTER (b LIKE 'gsis:%') AS gsis_ids
FROM reachable
GROUP BY a
