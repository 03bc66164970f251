-- The figures of each seller state.
SELECT seller_state, count(*) AS orders, count(score) AS scored_orders,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM order_states
GROUP BY seller_state
