SELECT log_time, order_id, order_item_id, payment_sequential, errors, errors = '' AS is_valid
FROM checked_log
