SELECT count(*) AS n_series, count(cv) AS n_defined, min(cv) AS min_cv, median(cv) AS median_cv, max(cv) AS max_cv
FROM profiles
