SELECT store_id, item_id, direction, count(*) AS n_changes, avg(delta) AS mean_delta
FROM price_changes WHERE delta IS NOT NULL GROUP BY ALL
