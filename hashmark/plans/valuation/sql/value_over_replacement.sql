-- uses: join_replacement_level
SELECT *, greatest(dyn_val - replacement_level, 0) AS vor FROM join_replacement_level
