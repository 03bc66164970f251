WITH firsts AS (
    SELECT * FROM delivered_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_purchase_timestamp, order_id) = 1
),
outcomes AS (
    SELECT (7 * floor(days / 7))::BIGINT AS from_days,
           EXISTS (
               SELECT 1 FROM delivered_orders AS o
               WHERE o.customer_id = f.customer_id AND o.order_id <> f.order_id
                 AND o.order_purchase_timestamp > f.order_delivered_customer_date
                 AND o.order_purchase_timestamp <= f.order_delivered_customer_date + INTERVAL 180 DAY
           ) AS came_back
    FROM firsts AS f
)
SELECT from_days, count(*) AS customers, count(*) FILTER (came_back) AS returned,
       returned / customers AS return_rate
FROM outcomes
GROUP BY from_days
