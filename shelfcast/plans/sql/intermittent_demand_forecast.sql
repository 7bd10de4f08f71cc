WITH known AS (
    SELECT *, pow(0.95, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC)) AS day_weight,
           pow(0.9, row_number() OVER (PARTITION BY store_id, item_id, sales > 0 ORDER BY date DESC)) AS sale_weight
    FROM history WHERE sales IS NOT NULL
),
rates AS (
    SELECT store_id, item_id, coalesce(
               sum(day_weight) FILTER (sales > 0) / sum(day_weight)
               * sum(sale_weight * sales) FILTER (sales > 0) / sum(sale_weight) FILTER (sales > 0), 0) AS sales_pred
    FROM known GROUP BY ALL
),
wanted AS (
    SELECT store_id, item_id, unnest(range(1, 29))::INT AS step FROM (SELECT DISTINCT store_id, item_id FROM history)
)
SELECT store_id, item_id, date, step, sales_pred
FROM wanted JOIN holdout_dates USING (step) LEFT JOIN rates USING (store_id, item_id)
