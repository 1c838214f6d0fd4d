-- uses: compose_full_names, normalized_names
SELECT sleeper_id, name, normalized || '|' || position AS match_key
FROM compose_full_names
JOIN normalized_names USING (name)
