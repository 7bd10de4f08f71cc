WITH chosen AS (
    SELECT model, max(cutoff) AS cutoff FROM issued WHERE cutoff <= (SELECT min(date) FROM holdout_dates) GROUP BY model
),
scored AS (
    SELECT model, cutoff, store_id, item_id, min(date) AS forecast_start,
           sum(abs(error)) / nullif(sum(abs(sales)), 0) AS series_wape
    FROM issued JOIN chosen USING (model, cutoff) LEFT JOIN pairs USING (model, cutoff, store_id, item_id, date)
    GROUP BY ALL
),
recent AS (FROM daily QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC) <= 56)
SELECT model, cutoff, store_id, item_id, date, sales, sales_pred, forecast_start, series_wape
FROM scored JOIN recent USING (store_id, item_id) LEFT JOIN issued USING (model, cutoff, store_id, item_id, date)
