-- uses: current_plays
SELECT season, posteam, yardline_100, coalesce(receiver_player_id, rusher_player_id) AS player_id,
    receiver_player_id IS NOT NULL AS is_target, coalesce(touchdown = 1, false) AS scored
FROM current_plays
WHERE player_id IS NOT NULL
