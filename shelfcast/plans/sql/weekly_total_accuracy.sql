SELECT model, cutoff, 5 * zero_days > n_days AS intermittent, count(*) AS n_weeks,
       sum(daily_error) / nullif(sum(daily_sales), 0) AS daily_wape,
       sum(abs(week_error)) / nullif(sum(abs(week_sales)), 0) AS weekly_wape
FROM paired_weeks JOIN profiles USING (store_id, item_id) GROUP BY ALL
