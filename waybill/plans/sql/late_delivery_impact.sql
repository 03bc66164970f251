SELECT seller_state,
       CASE sign(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)
           WHEN -1 THEN 'early' WHEN 0 THEN 'on_day' WHEN 1 THEN 'late' ELSE 'unknown'
       END AS timing,
       count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY seller_state) AS state_share,
       avg(score) AS avg_review_score
FROM order_states
GROUP BY seller_state, timing
