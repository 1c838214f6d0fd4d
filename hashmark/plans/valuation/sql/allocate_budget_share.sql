-- uses: split_top_n, auction_prices
SELECT pool.*, base_price FROM split_top_n pool JOIN auction_prices USING (sleeper_id)
