-- uses: filter_real_projections, compose_full_names
SELECT sleeper_id, season, gsis_id, name, position, team, age,
    printf(
        '%.1f',
        pass_yd * 0.04 + pass_td * 4 + pass_int * -2 + pass_2pt * 2 + rush_yd * 0.1 + rush_td * 6 + rush_2pt * 2
            + rec_yd * 0.1 + rec_td * 6 + rec_2pt * 2
            + rec * CASE position WHEN 'QB' THEN 0 WHEN 'TE' THEN 1 ELSE 0.5 END + fum_lost * -2
    )::DOUBLE AS proj_pts
FROM filter_real_projections
JOIN compose_full_names USING (sleeper_id)
