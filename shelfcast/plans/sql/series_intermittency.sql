SELECT store_id, item_id, n_days, zero_days, zero_share, 5 * zero_days > n_days AS intermittent FROM profiles
