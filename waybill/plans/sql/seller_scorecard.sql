SELECT seller_id, seller_state, count(*) AS orders, avg(days) AS avg_delivery_days,
       avg(score) AS avg_review_score,
       rank() OVER (PARTITION BY seller_state ORDER BY round(avg(hours) / 24, 6) DESC) AS slow_rank
FROM order_sellers JOIN sellers USING (seller_id)
GROUP BY seller_id, seller_state
