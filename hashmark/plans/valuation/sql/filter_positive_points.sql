-- uses: score_stat_lines
SELECT * FROM score_stat_lines WHERE proj_pts > 0
