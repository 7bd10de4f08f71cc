SELECT model, store_id, item_id, date, max(cutoff) AS cutoff,
       greatest(arg_max(sales_pred, cutoff), 0) AS sales_pred, count(*) AS n_runs
FROM issued WHERE sales_pred IS NOT NULL GROUP BY ALL
