SELECT store_id, item_id, max(date) AS last_date, count(sales) AS n_values, avg(sales) AS sales_pred
FROM (FROM merged_sales QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC) <= 28)
GROUP BY ALL
