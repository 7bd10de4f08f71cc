WITH incomplete AS (
    SELECT store_id, item_id FROM daily_sales
    GROUP BY ALL HAVING count(*) <> (SELECT count(DISTINCT date) FROM daily_sales)
)
SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT item_id) AS n_items, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT (store_id, item_id)) AS n_series, count(DISTINCT date) AS n_dates,
       n_rows - count(DISTINCT (store_id, item_id, date)) AS duplicate_rows,
       (SELECT count(*) FROM incomplete) AS incomplete_series,
       count(*) FILTER (sales = 0) AS zero_rows, zero_rows / nullif(n_rows, 0) AS zero_share
FROM daily_sales
