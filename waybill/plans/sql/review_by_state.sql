SELECT seller_state, count(score) AS scored_orders, count(*) - count(score) AS unscored_orders,
       avg(score) AS avg_review_score,
       count(*) FILTER (round(score) = 1) AS stars_1, count(*) FILTER (round(score) = 2) AS stars_2,
       count(*) FILTER (round(score) = 3) AS stars_3, count(*) FILTER (round(score) = 4) AS stars_4,
       count(*) FILTER (round(score) = 5) AS stars_5
FROM order_states
GROUP BY seller_state
