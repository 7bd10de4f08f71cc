SELECT store_id, item_id, date, sales FROM wide_days
