SELECT * FROM (
    SELECT f.*, wday, month, is_event::INT AS is_event, snap, sell_price,
           price_change_flag::INT AS price_change_flag, store_enc, item_enc
    FROM sales_features f JOIN panel USING (store_id, item_id, date)
    JOIN store_codes USING (store_id) JOIN item_codes USING (item_id) ANTI JOIN holdout_dates USING (date)
)
WHERE COLUMNS(*) IS NOT NULL
