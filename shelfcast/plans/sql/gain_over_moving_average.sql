WITH baselines AS (
    SELECT cutoff, store_id, item_id, avg(sales) AS baseline
    FROM (
        FROM daily JOIN (SELECT DISTINCT cutoff FROM issued) ON date < cutoff
        QUALIFY row_number() OVER (PARTITION BY cutoff, store_id, item_id ORDER BY date DESC) <= 28
    )
    GROUP BY ALL HAVING baseline IS NOT NULL
)
SELECT model, cutoff, segment, count(*) AS n_pairs, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape,
       sum(abs(sales - baseline)) / nullif(sum(abs(sales)), 0) AS baseline_wape,
       100 * (1 - wape / nullif(baseline_wape, 0)) AS gain_pct
FROM (
    SELECT model, cutoff, unnest([segment, 'overall']) AS segment, sales, error, baseline
    FROM pairs JOIN baselines USING (cutoff, store_id, item_id) JOIN profiles USING (store_id, item_id)
)
GROUP BY model, cutoff, segment
