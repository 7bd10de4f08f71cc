WITH price_points AS (
    SELECT store_id, item_id, ln(sell_price) AS x, ln(avg(sales)) AS y, count(sales) AS n
    FROM panel WHERE sell_price > 0 AND isfinite(sell_price)
    GROUP BY store_id, item_id, sell_price HAVING sum(sales) > 0
    QUALIFY sell_price BETWEEN median(sell_price) OVER (PARTITION BY store_id, item_id) / 4
                           AND median(sell_price) OVER (PARTITION BY store_id, item_id) * 4
),
centred AS (
    SELECT store_id, item_id, n, x - sum(n * x) OVER series / sum(n) OVER series AS dx,
           y - sum(n * y) OVER series / sum(n) OVER series AS dy
    FROM price_points WINDOW series AS (PARTITION BY store_id, item_id) QUALIFY count(*) OVER series > 1
)
SELECT item_id, count(DISTINCT store_id) AS n_stores, count(*) AS n_prices,
       sum(n * dx * dy) / sum(n * dx * dx) AS elasticity
FROM centred GROUP BY item_id
