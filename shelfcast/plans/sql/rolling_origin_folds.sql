WITH folds AS (
    SELECT fold, min(date) AS fold_start, max(date) AS fold_end
    FROM horizon_dates WHERE fold >= 0 GROUP BY fold HAVING count(*) = 28
)
SELECT fold, fold_start, fold_end, count(*) FILTER (date < fold_start) AS train_rows,
       count(DISTINCT (store_id, item_id)) FILTER (date < fold_start) AS train_series,
       count(*) FILTER (date >= fold_start) AS test_rows
FROM folds JOIN daily ON date <= fold_end GROUP BY ALL
