-- uses: id_crosswalk
SELECT i.gsis_id, i.pfr_id, count(*) AS map_rows, x.gsis_id AS owner_id, x.display_name AS owner_name
FROM platform_ids i
JOIN id_crosswalk x USING (pfr_id)
WHERE i.gsis_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM player_master m WHERE m.gsis_id = i.gsis_id AND m.pfr_id = i.pfr_id)
GROUP BY ALL
