WITH positions AS (
    SELECT store_id, item_id, unnest((SELECT list(DISTINCT date) FROM history)) AS date
    FROM (SELECT DISTINCT store_id, item_id FROM history)
)
SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date, list(sales ORDER BY date) AS sales
FROM positions LEFT JOIN history USING (store_id, item_id, date) GROUP BY ALL
