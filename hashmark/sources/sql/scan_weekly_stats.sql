SELECT * FROM weekly_stats WHERE season BETWEEN 2012 AND 2025
