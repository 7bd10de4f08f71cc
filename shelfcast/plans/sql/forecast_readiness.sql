WITH recent_nulls AS (
    SELECT DISTINCT store_id, item_id, true AS has_null FROM fold_history
    WHERE fold = -1 AND back <= 28 AND sales IS NULL
)
SELECT store_id, item_id, count(*) - count(step) AS history_rows, count(step) AS holdout_rows,
       CASE WHEN history_rows < 28 THEN 'short_history'
            WHEN bool_or(has_null) THEN 'null_history'
            WHEN holdout_rows < (SELECT count(*) FROM holdout_dates) THEN 'missing_days'
            WHEN EXISTS (FROM holdout_dates ANTI JOIN retail_calendar USING (date)) THEN 'no_calendar'
            WHEN NOT coalesce(bool_or(state_id IN ('CA', 'TX', 'NV')), false) THEN 'no_snap'
            WHEN count(sell_price) = 0 THEN 'no_price'
            ELSE 'ready' END AS status
FROM panel LEFT JOIN holdout_dates USING (date) LEFT JOIN stores USING (store_id)
LEFT JOIN recent_nulls USING (store_id, item_id)
GROUP BY store_id, item_id
