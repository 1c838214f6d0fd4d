-- uses: age_adjusted_values, replacement_levels
WITH valued AS (
    SELECT sleeper_id, position, proj_pts, dyn_val, greatest(dyn_val - replacement_level, 0) AS vor,
        if(position = 'QB', vor * 1.5, vor) AS vor_adj
    FROM age_adjusted_values
    JOIN replacement_levels USING (position)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY vor_adj DESC, dyn_val DESC, proj_pts DESC, sleeper_id) AS rank FROM valued
)
SELECT *, row_number() OVER (PARTITION BY position ORDER BY rank) AS pos_rank FROM ranked
