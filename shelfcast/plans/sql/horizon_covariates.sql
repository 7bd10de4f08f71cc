WITH wanted AS (
    SELECT store_id, item_id, unnest(range(1, 29))::INT AS step FROM (SELECT DISTINCT store_id, item_id FROM history)
)
SELECT store_id, item_id, date, step, wday, month, is_event::INT AS is_event, snap, sell_price,
       price_change_flag::INT AS price_change_flag, wday + month + snap + sell_price IS NOT NULL AS complete
FROM wanted JOIN holdout_dates USING (step) LEFT JOIN panel USING (store_id, item_id, date)
