SELECT count(*) AS orders, count(score) AS scored_orders, avg(score) AS avg_review_score,
       avg(days) AS avg_delivery_days
FROM delivered_orders
