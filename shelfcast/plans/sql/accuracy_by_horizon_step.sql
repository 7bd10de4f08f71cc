SELECT model, (date - cutoff + 1)::INT AS step, count(*) AS n_pairs, avg(abs(error)) AS mae, avg(error) AS bias,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM pairs GROUP BY ALL
