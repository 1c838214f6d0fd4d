-- uses: normalized_names
SELECT normalized || '|' || position AS match_key, arg_min(gsis_id, src_order) AS gsis_id,
    count(DISTINCT gsis_id) AS distinct_ids
FROM player_master
JOIN normalized_names ON name = display_name
WHERE gsis_id IS NOT NULL AND position IS NOT NULL
GROUP BY match_key
