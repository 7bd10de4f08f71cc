SELECT model, cutoff, date, count(*) AS n_pairs, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM (SELECT *, sales - sales_pred AS error FROM issued JOIN winning_reports USING (store_id, item_id, date))
WHERE error IS NOT NULL GROUP BY ALL
