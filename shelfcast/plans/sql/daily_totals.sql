SELECT date, coalesce(sum(sales), 0)::BIGINT AS units, count(*) AS n_series FROM daily GROUP BY date
