SELECT floor(lat)::INT AS cell_lat, floor(lng)::INT AS cell_lng, count(*) AS orders,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM delivered_orders
LEFT JOIN buyers USING (customer_id)
LEFT JOIN zip_positions ON zip_prefix = customer_zip_prefix
GROUP BY 1, 2
