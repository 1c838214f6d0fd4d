-- uses: assign_tiers, value_rankings
SELECT coalesce(t.position, 'ALL') AS position, coalesce(t.tier, 'ALL') AS tier, count(*) AS players,
    min(auction_value) AS min_price, max(auction_value) AS max_price, count(*) FILTER (rank <= 300) AS pool_players,
    sum(if(rank <= 300, auction_value, 0))::BIGINT AS pool_spend
FROM assign_tiers t
JOIN value_rankings USING (sleeper_id)
GROUP BY CUBE (t.position, t.tier)
HAVING count(*) > 0
