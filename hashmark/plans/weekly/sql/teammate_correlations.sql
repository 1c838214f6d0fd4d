-- uses: weekly_tenths
SELECT q.player_id AS qb_id, t.player_id AS teammate_id, count(*) AS weeks,
    sum(q.tenths + t.tenths) / 10 AS combined_points, nullif(corr(q.tenths, t.tenths), 'NaN'::DOUBLE) AS correlation
FROM weekly_tenths q
JOIN weekly_tenths t USING (season, week, team, opponent_team)
WHERE q.position = 'QB' AND t.position <> 'QB'
GROUP BY ALL
HAVING count(*) >= 4
