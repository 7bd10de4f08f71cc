SELECT *, lag(cutoff) OVER by_run AS previous_cutoff, wape - lag(wape) OVER by_run AS wape_change
FROM (
    SELECT model, store_id, cutoff, count(*) AS n_pairs, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape,
           avg(error) AS bias
    FROM pairs GROUP BY ALL
)
WINDOW by_run AS (PARTITION BY model, store_id ORDER BY cutoff)
