SELECT * FROM player_master
