SELECT * FROM merged_prices
