SELECT count(*) AS n_series, count(*) FILTER (5 * zero_days > n_days) AS n_intermittent,
       avg(zero_share) AS mean_zero_share, median(zero_share) AS median_zero_share
FROM profiles
