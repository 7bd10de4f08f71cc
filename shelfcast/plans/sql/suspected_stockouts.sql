WITH placed AS (
    SELECT *, min(date) FILTER (sales > 0) OVER series AS launch, max(date) FILTER (sales > 0) OVER series AS last_sale,
           count(*) FILTER (sales IS DISTINCT FROM 0) OVER (series ORDER BY date) AS run
    FROM daily WINDOW series AS (PARTITION BY store_id, item_id)
),
runs AS (
    SELECT store_id, item_id, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS run_days
    FROM placed WHERE sales = 0 AND date > launch GROUP BY store_id, item_id, run
),
judged AS (
    SELECT runs.*, (count(*) FILTER (sales = 0) + 1) / (count(*) + 2) AS zero_share,
           bool_or(run_start > last_sale) AS is_open,
           avg(run_days * sales) FILTER (run_start < last_sale AND date NOT BETWEEN run_start AND run_end) AS lost_units
    FROM runs JOIN placed USING (store_id, item_id) WHERE date BETWEEN launch AND last_sale GROUP BY ALL
)
SELECT * FROM judged WHERE run_days * ln(zero_share) < ln(1e-6) - 1e-9
