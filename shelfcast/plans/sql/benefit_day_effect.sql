SELECT state_id, snap, count(sales) AS n_values, avg(sales) AS mean_sales
FROM panel JOIN stores USING (store_id) WHERE snap IS NOT NULL GROUP BY ALL
