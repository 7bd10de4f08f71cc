WITH candidates AS (
    SELECT model, cutoff, store_id, item_id, zero_share, sum(abs(error)) / sum(abs(sales)) AS wape
    FROM pairs JOIN profiles USING (store_id, item_id) GROUP BY ALL HAVING sum(abs(sales)) > 0
),
tied AS (
    FROM (
        SELECT *, unnest(['Well-predicted', 'Poorly predicted', 'Intermittent']) AS label,
               unnest([-wape, wape, zero_share]) AS merit
        FROM candidates
    )
    QUALIFY merit >= max(merit) OVER (PARTITION BY model, cutoff, store_id, label) - 1e-9
)
SELECT model, cutoff, store_id, label, item_id, wape, zero_share
FROM tied QUALIFY item_id = min(item_id) OVER (PARTITION BY model, cutoff, store_id, label)
