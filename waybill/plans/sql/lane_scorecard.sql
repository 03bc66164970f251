SELECT seller_state, customer_state, count(*) AS orders, avg(days) AS avg_delivery_days,
       avg(score) AS avg_review_score,
       count(*) / sum(count(*)) OVER (PARTITION BY seller_state) AS origin_share
FROM order_states LEFT JOIN buyers USING (customer_id)
GROUP BY seller_state, customer_state
