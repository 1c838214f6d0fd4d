-- uses: compose_full_names, normalized_names, name_lookup
SELECT d.*, nullif(l.gsis_id, '') AS matched_id
FROM compose_full_names d
JOIN normalized_names n USING (name)
LEFT JOIN name_lookup l ON l.match_key = n.normalized || '|' || d.position
