SELECT received_at::DATE AS received_date, count(*) AS n_reports, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (store_id IS NULL OR item_id IS NULL OR date IS NULL OR sales IS NULL) AS n_incomplete,
       count(*) FILTER (received_at::DATE - date > 1) AS n_late, count(*) FILTER (sales = 0) AS n_zero
FROM (SELECT *, count(*) AS copies FROM sales_reports GROUP BY ALL) GROUP BY 1
