SELECT *
FROM (SELECT DISTINCT * FROM (SELECT order_id, unnest(product_id) AS product_id FROM delivered_orders))
JOIN product_categories USING (product_id)
