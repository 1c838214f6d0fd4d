-- uses: projection_table, join_age_curve
SELECT sleeper_id, p.position, p.age, proj_pts, age_multiplier, proj_pts * age_multiplier AS dyn_val
FROM projection_table p
JOIN join_age_curve USING (sleeper_id)
