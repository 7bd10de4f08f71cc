WITH updates AS (
    SELECT store_id, item_id, date, sales FROM delivered_sales WHERE date >= DATE '2013-01-01' AND sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, date ORDER BY file_id DESC, line_no DESC) = 1
),
affected AS (
    SELECT store_id, item_id FROM updates UNION SELECT store_id, item_id FROM merged_prices WHERE file_id IS NOT NULL
),
merged AS (
    SELECT store_id, item_id, date, coalesce(u.sales, w.sales) AS sales
    FROM wide_days w FULL JOIN updates u USING (store_id, item_id, date)
),
filled AS (
    SELECT merged.*,
           coalesce(last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date),
                    last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date DESC)) AS sell_price
    FROM merged JOIN affected USING (store_id, item_id) JOIN calendar USING (date)
    LEFT JOIN (FROM merged_prices WHERE NOT isnan(sell_price)) p USING (store_id, item_id, wm_yr_wk)
    WINDOW series AS (PARTITION BY store_id, item_id)
)
SELECT *, coalesce(sell_price <> lag(sell_price) OVER by_date, false) AS price_change_flag
FROM filled WINDOW by_date AS (PARTITION BY store_id, item_id ORDER BY date)
