SELECT store_id, item_id, n_days, max(date) AS last_date, zero_share, mean, std, cv
FROM profiles JOIN daily USING (store_id, item_id) GROUP BY ALL
