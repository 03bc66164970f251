WITH cells AS (
    SELECT DISTINCT omitted::INT AS omitted,
           CASE WHEN omitted & 4 = 0 THEN seller_state END AS seller_state,
           CASE WHEN omitted & 2 = 0 THEN customer_state END AS customer_state,
           CASE WHEN omitted & 1 = 0 THEN purchase_month END AS purchase_month,
           order_id, days, score
    FROM delivered_orders
    LEFT JOIN (SELECT order_id, seller_state FROM order_states) USING (order_id)
    LEFT JOIN buyers USING (customer_id),
    range(8) AS subsets(omitted)
)
SELECT omitted, seller_state, customer_state, purchase_month, count(*) AS orders,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM cells
GROUP BY ALL
