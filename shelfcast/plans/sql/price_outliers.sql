SELECT *, median(sell_price) OVER (PARTITION BY store_id, item_id) AS median_price
FROM weekly_prices WHERE isfinite(sell_price) QUALIFY sell_price > 4 * median_price OR 4 * sell_price < median_price
