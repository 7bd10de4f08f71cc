WITH RECURSIVE replayed AS (
    SELECT model, cutoff, segment, unnest([95, 99]) AS service_level,
           unnest([safety_stock_95, safety_stock_99]) AS safety, sold, expected
    FROM (
        SELECT model, cutoff, store_id, item_id, list(greatest(sales, 0) ORDER BY date) AS sold,
               list(greatest(sales_pred, 0) ORDER BY date) AS expected
        FROM pairs WHERE date - cutoff BETWEEN 0 AND 27 GROUP BY ALL HAVING count(*) = 28
    ) JOIN (SELECT * REPLACE (cutoff + 28 AS cutoff) FROM stock WHERE sigma_error IS NOT NULL)
    USING (model, cutoff, store_id, item_id)
),
-- A week opens with what the week before left, plus what that week ordered.
weeks AS (
    SELECT *, 0 AS days_done, list_sum(expected[1:7]) + safety AS opening FROM replayed
    UNION ALL
    SELECT * REPLACE (
        days_done + 7 AS days_done,
        greatest(opening - list_sum(sold[weeks.days_done + 1:weeks.days_done + 7]), 0)
        + greatest(list_sum(expected[weeks.days_done + 1:weeks.days_done + 14]) + safety - opening, 0) AS opening
    )
    FROM weeks WHERE days_done < 21
)
SELECT model, cutoff, segment, service_level, count(*) // 4 AS n_series, sum(so_far[7])::BIGINT AS demand_units,
       sum(greatest(so_far[7] - opening, 0)) AS lost_units, 1 - lost_units / nullif(demand_units, 0) AS fill_rate,
       sum(list_sum([greatest(opening - units, 0) FOR units IN so_far])) / 28 AS mean_stock
FROM (SELECT *, [list_sum(sold[days_done + 1:days_done + n]) FOR n IN range(1, 8)] AS so_far FROM weeks)
GROUP BY model, cutoff, segment, service_level
