SELECT store_id, item_id, previous + 1 AS gap_start, date - 1 AS gap_end, (date - previous - 1)::INT AS missing_days
FROM (SELECT *, lag(date) OVER (PARTITION BY store_id, item_id ORDER BY date) AS previous FROM daily)
WHERE missing_days > 0
