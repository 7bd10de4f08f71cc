WITH best AS (
    SELECT *, row_number() OVER (ORDER BY units DESC, store_id, item_id)::INT AS rank
    FROM (SELECT store_id, item_id, coalesce(sum(sales), 0)::BIGINT AS units FROM history GROUP BY ALL)
    QUALIFY rank <= 10
)
SELECT store_id, item_id, rank, units, date AS ds, sales AS y FROM best JOIN history USING (store_id, item_id)
