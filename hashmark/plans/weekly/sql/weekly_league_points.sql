-- uses: weekly_tenths
SELECT * EXCLUDE (tenths), tenths / 10 AS league_points FROM weekly_tenths
