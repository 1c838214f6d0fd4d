-- uses: resolve_player_ids
SELECT sleeper_id, gsis_id, name, position, method, count(*) OVER same_id AS entries,
    count(*) FILTER (method = 'own') OVER same_id AS owners
FROM resolve_player_ids
WHERE gsis_id <> ''
WINDOW same_id AS (PARTITION BY gsis_id)
QUALIFY entries > 1
