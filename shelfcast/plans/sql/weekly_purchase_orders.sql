WITH latest AS (FROM issued JOIN latest_runs USING (model, cutoff) WHERE date >= cutoff AND sales_pred IS NOT NULL),
targets AS (SELECT model, cutoff, store_id, item_id FROM latest WHERE date < cutoff + 7 GROUP BY ALL HAVING count(*) = 7),
spread AS (
    SELECT model, store_id, item_id, stddev_samp(error) AS sigma_error
    FROM pairs p JOIN latest_runs l USING (model) WHERE p.cutoff < l.cutoff AND date < l.cutoff GROUP BY ALL
),
counted AS (
    SELECT t.*, if(c.lead_days > 0, c.lead_days, 7) AS lead_days,
           (on_hand + coalesce(on_order, 0) - (
               SELECT coalesce(sum(sales), 0) FROM daily d
               WHERE d.store_id = t.store_id AND d.item_id = t.item_id AND d.date > c.date AND d.date < cutoff
           ))::BIGINT AS position
    FROM targets t LEFT JOIN stock_counts c ON c.store_id = t.store_id AND c.item_id = t.item_id
         AND c.date BETWEEN cutoff - 7 AND cutoff - 1 AND on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, t.store_id, t.item_id ORDER BY c.date DESC) = 1
),
needs AS (
    SELECT model, cutoff, store_id, item_id, lead_days, position,
           CASE WHEN count(*) = lead_days::BIGINT + 7 THEN sum(greatest(sales_pred, 0)) END AS demand
    FROM counted JOIN latest USING (model, cutoff, store_id, item_id) WHERE date - cutoff - 7 < lead_days
    GROUP BY model, cutoff, store_id, item_id, lead_days, position
),
shortfalls AS (
    SELECT needs.*, segment, ceil(demand + 1.65 * sigma_error * sqrt(lead_days) - position - 1e-6) AS short_95,
           ceil(demand + 2.33 * sigma_error * sqrt(lead_days) - position - 1e-6) AS short_99
    FROM needs LEFT JOIN spread USING (model, store_id, item_id) LEFT JOIN profiles USING (store_id, item_id)
)
SELECT * EXCLUDE (segment, short_95, short_99),
       if(short_95 < 0, 0, short_95)::BIGINT AS order_95, if(short_99 < 0, 0, short_99)::BIGINT AS order_99,
       CASE WHEN short_95 IS NULL THEN 'incomplete' WHEN segment = 'volatile' THEN 'review' ELSE 'auto' END AS route
FROM shortfalls
