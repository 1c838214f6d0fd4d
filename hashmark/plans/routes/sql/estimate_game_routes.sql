-- uses: join_id_crosswalk
SELECT *, round(share * team_dropbacks, 6) AS routes FROM join_id_crosswalk WHERE gsis_id IS NOT NULL
