WITH requests(store_id, item_id) AS (
    VALUES ('CA_1', 'FOODS_3_20000'), ('TX_1', 'FOODS_3_20001'), ('CA_1', 'FOODS_3_20003'),
           ('TX_1', 'FOODS_3_20004'), ('TX_1', 'FOODS_3_20006'), ('ca_1', 'FOODS_3_20001')
),
filled AS (
    SELECT store_id, item_id, date, sales, is_event,
           coalesce(last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date),
                    last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date DESC)) AS sell_price
    FROM wide_days JOIN requests USING (store_id, item_id) JOIN calendar USING (date)
    LEFT JOIN (FROM weekly_prices WHERE NOT isnan(sell_price)) p USING (store_id, item_id, wm_yr_wk)
    WINDOW series AS (PARTITION BY store_id, item_id)
)
SELECT *, coalesce(sell_price <> lag(sell_price) OVER w, false) AS price_change_flag,
       CASE WHEN price_change_flag AND count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) = 14
            THEN avg(sales) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
                 - avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS delta
FROM filled WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date)
