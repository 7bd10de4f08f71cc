WITH RECURSIVE rolled AS (
    SELECT store_id, item_id, 0 AS step, recent FROM full_recent_history WHERE fold = -1
    UNION ALL
    SELECT store_id, item_id, h.step, list_append(recent[2:], greatest(0,
        0.3 * recent[-7] + 0.2 * recent[-14] + 0.1 * recent[-28]
        + 0.2 * list_avg(recent[-7:]) + 0.25 * list_avg(recent)
        - 0.1 * list_stddev_samp(recent[-7:]) + 0.05 * list_stddev_samp(recent)
        + 0.3 * coalesce(is_event, false)::INT - 0.1))
    FROM rolled JOIN holdout_dates h ON h.step = rolled.step + 1 LEFT JOIN calendar USING (date)
)
SELECT store_id, item_id, date, step, recent[-1] AS sales_pred FROM rolled JOIN holdout_dates USING (step)
