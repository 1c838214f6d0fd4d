-- uses: auction_prices
SELECT sleeper_id, position, rank <= 300 AS in_pool, auction_value FROM auction_prices
