WITH scored AS (
    SELECT model, unnest([segment, 'overall']) AS segment, sales, error
    FROM baseline_pairs JOIN profiles USING (store_id, item_id) WHERE fold = -1
)
SELECT model, segment, count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM (SELECT model, unnest(['overall', 'stable', 'volatile']) AS segment FROM baseline_models)
LEFT JOIN scored USING (model, segment) GROUP BY model, segment
