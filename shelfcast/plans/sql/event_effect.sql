SELECT coalesce(c.is_event, false) AS is_event, count(sales) AS n_values, avg(sales) AS mean_sales
FROM daily LEFT JOIN calendar c USING (date) GROUP BY 1
