SELECT store_id, item_id, date, sales,
       lag(sales, 7) OVER w::DOUBLE AS lag_7, lag(sales, 14) OVER w::DOUBLE AS lag_14,
       lag(sales, 28) OVER w::DOUBLE AS lag_28,
       CASE WHEN count(sales) OVER w7 = 7 THEN avg(sales) OVER w7 END AS roll_mean_7,
       CASE WHEN count(sales) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS roll_std_7,
       CASE WHEN count(sales) OVER w28 = 28 THEN avg(sales) OVER w28 END AS roll_mean_28,
       CASE WHEN count(sales) OVER w28 = 28 THEN stddev_samp(sales) OVER w28 END AS roll_std_28
FROM merged_sales
WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date),
       w7 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY bool_or(change <> 'kept') OVER (w ROWS BETWEEN 28 PRECEDING AND CURRENT ROW)
