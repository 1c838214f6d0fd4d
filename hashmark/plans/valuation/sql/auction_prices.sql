-- uses: value_rankings
WITH pool AS (
    SELECT sleeper_id, position, rank, vor_adj,
        greatest(round_even(1 + vor_adj / sum(vor_adj) OVER () * 2700, 0), 1)::BIGINT AS base_price
    FROM value_rankings
    WHERE rank <= 300
)
SELECT *,
    base_price + if(row_number() OVER (ORDER BY base_price DESC, rank) = 1, 3000 - sum(base_price) OVER (), 0)::BIGINT
        AS auction_value
FROM pool
UNION ALL
SELECT sleeper_id, position, rank, vor_adj, 1, 1 FROM value_rankings WHERE rank > 300
