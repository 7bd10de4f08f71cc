SELECT store_id, item_id, date, sales, count(sales) OVER w AS n_recent, avg(sales) OVER w AS recent_mean,
       stddev_samp(sales) OVER w AS recent_std, (sales - recent_mean) / greatest(recent_std, 1) AS z_score
FROM daily WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY n_recent >= 7 AND z_score > 6 + 1e-9
