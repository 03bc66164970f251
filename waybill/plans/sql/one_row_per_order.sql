SELECT * EXCLUDE (errors, place)
FROM ordered_log
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY log_time, order_item_id NULLS FIRST, payment_sequential NULLS FIRST, place
) = 1
