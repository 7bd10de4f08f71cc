SELECT store_id, item_id, date, sell_price, price_change_flag FROM panel
