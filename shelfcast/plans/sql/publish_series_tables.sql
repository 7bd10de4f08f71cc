SELECT store_id, item_id, coalesce(n_days, 0) AS n_days, first_date, last_date, coalesce(n_weeks, 0) AS n_weeks,
       coalesce(units, 0)::BIGINT AS units, coalesce(n_priced_days, 0) AS n_priced_days, coalesce(revenue, 0) AS revenue
FROM (
    SELECT store_id, item_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date, sum(sales) AS units,
           count(sell_price) AS n_priced_days, sum(sales * sell_price) AS revenue
    FROM daily LEFT JOIN retail_calendar USING (date)
    LEFT JOIN (FROM weekly_prices WHERE isfinite(sell_price)) USING (store_id, item_id, wm_yr_wk)
    GROUP BY store_id, item_id
) FULL JOIN (SELECT store_id, item_id, count(*) AS n_weeks FROM weekly_prices GROUP BY ALL) USING (store_id, item_id)
