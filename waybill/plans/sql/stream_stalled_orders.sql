WITH current_rows AS (
    SELECT order_id, order_status, log_time AS last_log_time,
           (epoch_us(max(log_time) OVER ()) - epoch_us(log_time)) // 3600000000 AS silent_hours
    FROM order_landing
    WHERE order_id IS NOT NULL AND log_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_time DESC, id DESC) = 1
)
SELECT * FROM current_rows
WHERE silent_hours >= 48 AND (order_status IN ('delivered', 'canceled', 'unavailable')) IS NOT TRUE
