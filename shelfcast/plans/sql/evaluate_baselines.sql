SELECT model, count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM baseline_models LEFT JOIN (FROM baseline_pairs WHERE fold = -1) USING (model) GROUP BY model
