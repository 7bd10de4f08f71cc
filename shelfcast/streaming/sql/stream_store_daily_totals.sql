SELECT store_id, date, sum(sales)::BIGINT AS units, count(*) AS n_items, count(*) FILTER (sales = 0) AS zero_items
FROM winning_reports GROUP BY ALL
