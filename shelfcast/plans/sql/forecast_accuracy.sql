SELECT model, cutoff, count(*) AS n_forecasts,
       count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM issued LEFT JOIN pairs USING (model, cutoff, store_id, item_id, date) GROUP BY model, cutoff
