-- uses: receiver_shares, filter_dropbacks
SELECT * REPLACE (share::DOUBLE AS share)
FROM receiver_shares
JOIN (SELECT season, week, team, count(*) AS team_dropbacks FROM filter_dropbacks GROUP BY ALL)
    USING (season, week, team)
