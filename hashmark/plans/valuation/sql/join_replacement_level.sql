-- uses: age_adjusted_values, replacement_levels
SELECT sleeper_id, position, dyn_val, replacement_level
FROM age_adjusted_values
JOIN replacement_levels USING (position)
