WITH backtest AS (
    SELECT store_id, item_id, model, count(*) AS n_compared, avg(abs(error)) AS backtest_mae
    FROM (FROM baseline_pairs WHERE fold >= 0 QUALIFY count(*) OVER (PARTITION BY store_id, item_id, date) = 3)
    GROUP BY ALL
),
winners AS (
    FROM (FROM backtest QUALIFY backtest_mae <= min(backtest_mae) OVER (PARTITION BY store_id, item_id) + 1e-9)
    JOIN baseline_models USING (model)
    QUALIFY preference = min(preference) OVER (PARTITION BY store_id, item_id)
),
choices AS (
    SELECT store_id, item_id, coalesce(model, '28-day Moving Average') AS model,
           coalesce(n_compared, 0) AS n_compared, backtest_mae
    FROM (SELECT DISTINCT store_id, item_id FROM history) LEFT JOIN winners USING (store_id, item_id)
)
SELECT choices.*, avg(abs(error)) AS holdout_mae
FROM choices LEFT JOIN (FROM baseline_pairs WHERE fold = -1) USING (store_id, item_id, model) GROUP BY ALL
