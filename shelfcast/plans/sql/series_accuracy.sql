SELECT model, cutoff, store_id, item_id, count(*) AS n_matches, count(*) - count(error) AS n_incomplete,
       if(n_incomplete = 0, sqrt(avg(error * error)), NULL) AS rmse,
       if(n_incomplete = 0, avg(abs(error)), NULL) AS mae,
       if(n_incomplete = 0, sum(abs(error)) / nullif(sum(abs(sales)), 0), NULL) AS wape
FROM matches GROUP BY model, cutoff, store_id, item_id
