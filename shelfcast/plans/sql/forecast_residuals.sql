SELECT model, cutoff, store_id, item_id, date, sales, sales_pred, error AS residual, segment,
       coalesce(is_event, false) AS is_event
FROM matches JOIN profiles USING (store_id, item_id) LEFT JOIN calendar USING (date)
