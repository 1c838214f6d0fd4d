-- uses: value_rankings
SELECT sleeper_id, pos_rank, proj_pts, printf('%s%d · %.0f proj pts', position, pos_rank, proj_pts) AS ranking_note
FROM value_rankings
