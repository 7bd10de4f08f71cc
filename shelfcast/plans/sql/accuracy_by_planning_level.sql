WITH totals AS (
    SELECT model, cutoff, 'series' AS level, sales, error FROM pairs
    UNION ALL SELECT model, cutoff, 'item', sum(sales), sum(error) FROM pairs GROUP BY model, cutoff, date, item_id
    UNION ALL SELECT model, cutoff, 'store', sum(sales), sum(error) FROM pairs GROUP BY model, cutoff, date, store_id
    UNION ALL SELECT model, cutoff, 'chain', sum(sales), sum(error) FROM pairs GROUP BY model, cutoff, date
)
SELECT model, cutoff, level, count(*) AS n_pairs, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM totals GROUP BY ALL
