-- uses: score_stat_lines
SELECT * EXCLUDE (season) FROM score_stat_lines WHERE season = 2026 AND proj_pts > 0
