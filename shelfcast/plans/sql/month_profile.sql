SELECT month, count(sales) AS n_values, avg(sales) AS mean_sales FROM daily JOIN calendar USING (date) GROUP BY month
