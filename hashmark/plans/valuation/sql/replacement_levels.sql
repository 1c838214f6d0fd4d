-- uses: position_demand, age_adjusted_values
SELECT position, demand, count(dyn_val) AS pool_size,
    coalesce(list(dyn_val ORDER BY dyn_val DESC)[least(demand, count(dyn_val))], 0) AS replacement_level
FROM position_demand
LEFT JOIN age_adjusted_values USING (position)
GROUP BY position, demand
