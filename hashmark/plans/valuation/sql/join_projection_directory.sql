-- uses: filter_real_projections, compose_full_names
SELECT * FROM filter_real_projections JOIN compose_full_names USING (sleeper_id)
