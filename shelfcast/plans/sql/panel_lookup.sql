SELECT item_id, store_id, sales, date, wm_yr_wk, weekday, wday, month, year,
       event_name_1, event_type_1, event_name_2, event_type_2, snap, is_event, sell_price, price_change_flag
FROM panel SEMI JOIN (
    FROM sales_reports
    WHERE sales IS NULL OR date IS NULL OR store_id NOT IN (SELECT store_id FROM stores)
       OR date NOT IN (SELECT date FROM retail_calendar)
) USING (store_id, item_id)
