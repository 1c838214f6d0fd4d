-- A snap row meets each of its team's games in that week.
-- uses: receiver_shares, team_dropbacks, id_crosswalk
SELECT s.*, x.gsis_id, s.share * d.team_dropbacks AS routes
FROM receiver_shares s
JOIN team_dropbacks d USING (season, week, team)
JOIN id_crosswalk x ON x.pfr_id = s.pfr_player_id
