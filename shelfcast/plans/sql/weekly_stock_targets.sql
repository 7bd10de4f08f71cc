WITH demand AS (
    SELECT model, cutoff, store_id, item_id, sum(greatest(sales_pred, 0)) AS lead_demand
    FROM issued JOIN latest_runs USING (model, cutoff)
    WHERE date BETWEEN cutoff AND cutoff + 6 GROUP BY ALL HAVING count(sales_pred) = 7
),
spread AS (
    SELECT model, store_id, item_id, stddev_samp(error) AS sigma_error
    FROM pairs p JOIN latest_runs l USING (model) WHERE p.cutoff < l.cutoff AND date < l.cutoff GROUP BY ALL
)
SELECT demand.*, sigma_error, lead_demand + 1.65 * sigma_error * sqrt(7) AS target_95,
       lead_demand + 2.33 * sigma_error * sqrt(7) AS target_99
FROM demand LEFT JOIN spread USING (model, store_id, item_id)
