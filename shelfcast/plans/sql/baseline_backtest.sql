SELECT *, CASE WHEN count(wape) OVER folds = 3 THEN avg(wape) OVER folds END AS mean_cv_wape
FROM (
    SELECT model, fold, count(error) AS n_pairs, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
    FROM (SELECT model, unnest([0, 1, 2]) AS fold FROM baseline_models)
    LEFT JOIN baseline_pairs USING (model, fold) GROUP BY model, fold
)
WINDOW folds AS (PARTITION BY model)
