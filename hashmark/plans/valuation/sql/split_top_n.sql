-- uses: value_rankings
SELECT sleeper_id, vor_adj, dyn_val, proj_pts, rank::INT AS rank FROM value_rankings WHERE rank <= 300
