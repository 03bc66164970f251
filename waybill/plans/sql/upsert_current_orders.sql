WITH versions AS (
    SELECT order_id, log_time, customer_id, order_status, order_delivered_customer_date,
           log_time AS landed_time
    FROM order_landing
    UNION ALL
    SELECT order_id, log_time, customer_id, order_status, order_delivered_customer_date, NULL
    FROM order_log
)
SELECT * EXCLUDE (landed_time),
       CASE WHEN max(landed_time) OVER same_order IS NULL THEN 'inserted'
            WHEN log_time > max(landed_time) OVER same_order THEN 'updated'
            ELSE 'kept'
       END AS change_type
FROM versions
WHERE order_id IS NOT NULL AND log_time IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY
    log_time DESC, order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
    customer_id DESC NULLS LAST
) = 1
