SELECT model, cutoff, segment, count(*) AS n_weeks,
       avg((week_error <= safety_stock_95 + 1e-6)::INT) AS covered_95,
       avg((week_error <= safety_stock_99 + 1e-6)::INT) AS covered_99
FROM paired_weeks JOIN (SELECT * REPLACE (cutoff + 28 AS cutoff) FROM stock WHERE sigma_error IS NOT NULL)
USING (model, cutoff, store_id, item_id) GROUP BY ALL
