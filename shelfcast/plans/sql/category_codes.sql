SELECT store_id, item_id, store_enc, item_enc
FROM (SELECT store_id, item_id FROM daily_sales UNION SELECT store_id, item_id FROM sales_reports)
LEFT JOIN store_codes USING (store_id) LEFT JOIN item_codes USING (item_id)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL
