-- Values are counted in twentieths of a point, so that all arithmetic is on whole numbers.
-- uses: season_finishes, position_demand
WITH placed AS (
    SELECT season, player_id, position, points, round(points * 10)::BIGINT AS tenths,
        row_number() OVER (PARTITION BY season, position ORDER BY points DESC) <= demand AS in_demand
    FROM season_finishes
    JOIN position_demand USING (position)
), valued AS (
    SELECT *,
        greatest(tenths - min(tenths) FILTER (in_demand) OVER (PARTITION BY season, position), 0)
            * if(position = 'QB', 3, 2) AS twentieths
    FROM placed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY twentieths DESC, tenths DESC, player_id, position) AS rank
    FROM valued
), priced AS (
    SELECT *, nullif(sum(twentieths) FILTER (rank <= 300) OVER (PARTITION BY season), 0) AS total,
        if(rank <= 300, 2700 * twentieths, 0) AS claim, 1 + claim // total AS whole, 2 * (claim % total) AS twice_rest,
        whole + (twice_rest > total OR (twice_rest = total AND whole % 2 = 1))::INT AS price
    FROM ranked
)
SELECT season, player_id, position, points, twentieths / 20 AS vor_adj, rank,
    (price + if(rank = 1, 3000 - sum(price) FILTER (rank <= 300) OVER (PARTITION BY season), 0))::BIGINT
        AS auction_value
FROM priced
