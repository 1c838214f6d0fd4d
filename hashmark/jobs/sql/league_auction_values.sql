-- uses: join_projection_directory, join_age_curve
WITH rules AS (
    SELECT *, unnest(['QB', 'RB', 'WR', 'TE']) AS position, unnest([ppr_qb, ppr_rb, ppr_wr, ppr_te]) AS ppr,
        unnest([demand_qb, demand_rb, demand_wr, demand_te]) AS demand
    FROM league_rules
    WHERE least(demand_qb, demand_rb, demand_wr, demand_te) >= 1
), scored AS (
    SELECT league_id, sleeper_id, position, demand, qb_premium, top_n, budget,
        printf(
            '%.1f',
            pass_yd * 0.04 + pass_td * pass_td_pts + pass_int * -2 + pass_2pt * 2 + rush_yd * 0.1 + rush_td * 6
                + rush_2pt * 2 + rec_yd * 0.1 + rec_td * 6 + rec_2pt * 2 + rec * ppr + fum_lost * -2
        )::DOUBLE AS proj_pts
    FROM join_projection_directory
    JOIN rules USING (position)
    WHERE season = 2026
), placed AS (
    SELECT s.*, proj_pts * age_multiplier AS dyn_val,
        row_number() OVER (PARTITION BY league_id, s.position ORDER BY proj_pts * age_multiplier DESC) AS place
    FROM scored s
    JOIN join_age_curve USING (sleeper_id)
    WHERE proj_pts > 0
), valued AS (
    SELECT *,
        greatest(dyn_val - min(dyn_val) FILTER (place <= demand) OVER (PARTITION BY league_id, position), 0)
            * if(position = 'QB', qb_premium, 1) AS vor_adj
    FROM placed
), pools AS (
    SELECT *,
        row_number() OVER (PARTITION BY league_id ORDER BY vor_adj DESC, dyn_val DESC, proj_pts DESC, sleeper_id)
            AS rank
    FROM valued
    QUALIFY rank <= top_n
), based AS (
    SELECT *, greatest(round_even(1 + vor_adj / total * (budget - top_n), 0), 1)::BIGINT AS base_price
    FROM (SELECT *, sum(vor_adj) OVER (PARTITION BY league_id) AS total FROM pools)
    WHERE total > 0
)
SELECT league_id, sleeper_id, position, proj_pts, rank,
    base_price + if(
        row_number() OVER (PARTITION BY league_id ORDER BY base_price DESC, rank) = 1,
        budget - sum(base_price) OVER (PARTITION BY league_id),
        0
    )::BIGINT AS auction_value
FROM based
