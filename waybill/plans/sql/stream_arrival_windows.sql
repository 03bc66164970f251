SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start, order_status,
       count(*) AS row_count, count(*) - count(order_delivered_customer_date) AS undelivered_rows,
       max(payment_value) AS max_payment, max(load_timestamp) AS last_loaded_at
FROM order_landing
WHERE publish_time IS NOT NULL
GROUP BY ALL
