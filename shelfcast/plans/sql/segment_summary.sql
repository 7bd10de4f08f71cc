SELECT segment, count(DISTINCT (store_id, item_id)) AS n_series, coalesce(sum(sales), 0)::BIGINT AS units,
       avg(sales) AS mean_sales, min(cv) AS min_cv, max(cv) AS max_cv
FROM daily JOIN profiles USING (store_id, item_id) GROUP BY segment
