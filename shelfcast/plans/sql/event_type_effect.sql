SELECT event_type_1 AS event_type, count(sales) AS n_values, avg(sales) AS mean_sales,
       row_number() OVER (ORDER BY avg(sales) DESC NULLS LAST, event_type_1)::INT AS rank
FROM daily JOIN calendar USING (date) WHERE event_type_1 IS NOT NULL GROUP BY event_type_1
