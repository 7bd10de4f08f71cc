WITH RECURSIVE rolled AS (
    SELECT *, unnest([7, 28]) AS window_rows, 0 AS step
    FROM (SELECT *, unnest([0, 25, 50, 75]) AS weight_pct FROM full_recent_history WHERE fold >= 0)
    UNION ALL
    SELECT fold, store_id, item_id, list_append(recent[2:], greatest(0,
               weight_pct / 100 * recent[-7] + (100 - weight_pct) / 100 * list_avg(recent[-window_rows:]))),
           weight_pct, window_rows, step + 1
    FROM rolled WHERE step < 28
),
fold_scores AS (
    SELECT weight_pct, window_rows, fold, sum(abs(sales - recent[-1])) / nullif(sum(abs(sales)), 0) AS wape
    FROM rolled JOIN horizon_dates USING (fold, step) JOIN daily USING (store_id, item_id, date) GROUP BY ALL
),
blends AS (SELECT *, unnest([7, 28]) AS window_rows FROM (SELECT unnest([0, 25, 50, 75]) AS weight_pct))
SELECT *, row_number() OVER (ORDER BY mean_cv_wape NULLS LAST, weight_pct, window_rows)::INT AS rank
FROM (
    SELECT weight_pct, window_rows, CASE WHEN count(wape) = 3 THEN avg(wape) END AS mean_cv_wape
    FROM blends LEFT JOIN fold_scores USING (weight_pct, window_rows) GROUP BY weight_pct, window_rows
)
