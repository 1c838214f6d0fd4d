-- uses: auction_prices
WITH numbered AS (
    SELECT sleeper_id, position, auction_value,
        CASE
            WHEN auction_value >= 50 THEN 1 WHEN auction_value >= 30 THEN 2 WHEN auction_value >= 18 THEN 3
            WHEN auction_value >= 8 THEN 4 WHEN auction_value >= 2 THEN 5 ELSE 6
        END AS n
    FROM auction_prices
)
SELECT * EXCLUDE (n), 'TIER ' || n AS tier,
    ['Elite / anchor', 'Strong starter', 'Solid starter', 'Flex / depth', 'Bench upside', 'Min-value / stash'][n]
        AS tier_desc
FROM numbered
