WITH distances AS (
    SELECT order_id, days, score,
           max(2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - s.lat) / 2) ^ 2
               + cos(radians(s.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - s.lng) / 2) ^ 2
           )))) AS km
    FROM order_sellers
    JOIN sellers USING (seller_id)
    JOIN buyers USING (customer_id)
    JOIN zip_positions AS s ON s.zip_prefix = seller_zip_prefix
    JOIN zip_positions AS b ON b.zip_prefix = customer_zip_prefix
    GROUP BY ALL
)
SELECT (250 * floor(km / 250))::INT AS from_km, count(*) AS orders, avg(km) AS avg_km,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM distances
GROUP BY 1
