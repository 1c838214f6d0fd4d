-- uses: compose_full_names
WITH curves (position, multipliers) AS (
    VALUES ('QB', [1.04, 1.03, 1.00, 0.96, 0.90, 0.82]), ('RB', [1.12, 1.05, 0.96, 0.86, 0.74, 0.62]),
        ('WR', [1.12, 1.07, 1.00, 0.92, 0.84, 0.74]), ('TE', [1.10, 1.06, 1.00, 0.95, 0.90, 0.84])
), bands AS (
    SELECT position, unnest([23, 26, 28, 30, 32, 99]) AS cutoff, unnest(multipliers)::DOUBLE AS multiplier FROM curves
)
SELECT sleeper_id, d.position, age, coalesce(arg_min(multiplier, cutoff), 1) AS age_multiplier
FROM compose_full_names d
LEFT JOIN bands b ON b.position = d.position AND age <= cutoff
GROUP BY ALL
