WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY date DESC) AS back FROM wide_days),
forecast AS (
    SELECT store_id, item_id, stddev_samp(sales) / nullif(avg(sales), 0) AS cv,
           avg(sales) FILTER (back BETWEEN 29 AND 56) AS sales_pred
    FROM numbered GROUP BY ALL
),
scored AS (
    SELECT forecast.*, sum(abs(sales - sales_pred)) / nullif(sum(abs(sales)), 0) AS wape,
           stddev_samp(sales - sales_pred) AS sigma_error
    FROM forecast JOIN numbered USING (store_id, item_id) WHERE back <= 28 GROUP BY ALL
)
SELECT store_id, item_id, if(cv < median(cv) OVER (), 'stable', 'volatile') AS segment, sales_pred, wape, sigma_error,
       1.65 * sigma_error * sqrt(7) AS safety_stock_95, 2.33 * sigma_error * sqrt(7) AS safety_stock_99
FROM scored
