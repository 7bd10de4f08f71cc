WITH dated_prices AS (
    FROM weekly_prices JOIN (SELECT wm_yr_wk, min(date) AS starts FROM retail_calendar GROUP BY ALL) USING (wm_yr_wk)
    WHERE isfinite(sell_price)
),
priced AS (
    SELECT s.*, sell_price, unnest([95, 95, 99, 99]) AS stable_level, unnest([95, 99, 95, 99]) AS volatile_level
    FROM stock s ASOF LEFT JOIN dated_prices p ON s.store_id = p.store_id AND s.item_id = p.item_id AND cutoff >= starts
    WHERE sigma_error IS NOT NULL
)
SELECT model, cutoff, stable_level, volatile_level, sum(units) AS stock_units,
       coalesce(sum(units * sell_price), 0) AS stock_value, count(*) - count(sell_price) AS n_unpriced
FROM (
    SELECT *, if(if(segment = 'stable', stable_level, volatile_level) = 95, safety_stock_95, safety_stock_99) AS units
    FROM priced
)
GROUP BY ALL
