SELECT * EXCLUDE (errors, place)
FROM ordered_log
ORDER BY log_time DESC, order_id NULLS FIRST, order_item_id NULLS FIRST,
         payment_sequential NULLS FIRST, place
LIMIT 1
