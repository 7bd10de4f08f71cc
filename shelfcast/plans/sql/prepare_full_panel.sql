WITH filled AS (
    SELECT item_id, store_id, sales, date, c.* EXCLUDE (date, d, snap_ca, snap_tx, snap_nv, is_event),
           CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'NV' THEN snap_nv END AS snap, is_event,
           coalesce(last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date),
                    last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date DESC)) AS sell_price
    FROM wide_days JOIN calendar c USING (date) LEFT JOIN stores USING (store_id)
    LEFT JOIN (FROM weekly_prices WHERE NOT isnan(sell_price)) p USING (store_id, item_id, wm_yr_wk)
    WINDOW series AS (PARTITION BY store_id, item_id)
)
SELECT *, coalesce(sell_price <> lag(sell_price) OVER by_date, false) AS price_change_flag
FROM filled WINDOW by_date AS (PARTITION BY store_id, item_id ORDER BY date)
