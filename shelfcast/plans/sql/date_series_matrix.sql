SELECT date, store_id, list(sales ORDER BY item_id) AS sales
FROM (SELECT DISTINCT date FROM history) CROSS JOIN (SELECT DISTINCT store_id, item_id FROM history)
LEFT JOIN history USING (store_id, item_id, date) GROUP BY date, store_id
