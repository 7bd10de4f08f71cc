SELECT * EXCLUDE (sell_price, price_change_flag) FROM panel
