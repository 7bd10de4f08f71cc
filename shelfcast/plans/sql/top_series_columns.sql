SELECT date,
       max(sales) FILTER (rank = 1) AS rank_1, max(sales) FILTER (rank = 2) AS rank_2,
       max(sales) FILTER (rank = 3) AS rank_3, max(sales) FILTER (rank = 4) AS rank_4,
       max(sales) FILTER (rank = 5) AS rank_5, max(sales) FILTER (rank = 6) AS rank_6,
       max(sales) FILTER (rank = 7) AS rank_7, max(sales) FILTER (rank = 8) AS rank_8,
       max(sales) FILTER (rank = 9) AS rank_9, max(sales) FILTER (rank = 10) AS rank_10
FROM history JOIN (
    SELECT store_id, item_id, row_number() OVER (ORDER BY coalesce(sum(sales), 0) DESC, store_id, item_id) AS rank
    FROM history GROUP BY store_id, item_id
) USING (store_id, item_id)
GROUP BY date
