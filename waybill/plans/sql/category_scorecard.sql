SELECT category, count(*) AS orders, avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM (
    SELECT DISTINCT order_id, category, days, score
    FROM (SELECT order_id, days, score, unnest(product_id) AS product_id FROM delivered_orders)
    JOIN product_categories USING (product_id)
)
GROUP BY category
