WITH sightings AS (
    SELECT order_id, log_time, max(order_status) AS order_status
    FROM order_landing
    WHERE order_id IS NOT NULL AND log_time IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM sightings
    QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY order_id ORDER BY log_time)
)
SELECT order_id, (row_number() OVER in_time)::INT AS version_no, order_status,
       log_time AS valid_from, lead(log_time) OVER in_time AS valid_to,
       lead(log_time) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY log_time)
