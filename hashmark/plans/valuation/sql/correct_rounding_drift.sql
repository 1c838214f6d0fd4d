-- uses: allocate_budget_share, auction_prices
SELECT pool.*, auction_value FROM allocate_budget_share pool JOIN auction_prices USING (sleeper_id)
