SELECT * FROM game_snaps WHERE season BETWEEN 2012 AND 2025
