WITH newest AS (
    SELECT model, cutoff, store_id, item_id, cv, zero_share, sum(sales_pred) AS forecast_units
    FROM issued JOIN latest_runs USING (model, cutoff) JOIN profiles USING (store_id, item_id)
    WHERE segment = 'volatile' GROUP BY ALL
),
earlier AS (
    SELECT model, store_id, item_id, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS past_wape
    FROM pairs ANTI JOIN latest_runs USING (model, cutoff) GROUP BY ALL
)
SELECT newest.*, past_wape FROM newest LEFT JOIN earlier USING (model, store_id, item_id)
