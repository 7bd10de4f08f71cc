WITH week(weekday, day_order) AS (
    VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
           ('Saturday', 6), ('Sunday', 7)
)
SELECT weekday, day_order, count(sales) AS n_values, avg(sales) AS mean_sales
FROM week LEFT JOIN (daily JOIN calendar USING (date)) USING (weekday) GROUP BY ALL
