WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.held AS orders_a, b.held AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.held * b.held) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
HAVING count(*) >= 2
