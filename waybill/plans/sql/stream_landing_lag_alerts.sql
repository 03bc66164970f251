SELECT *, log_time + INTERVAL 5 MINUTE AS due_at
FROM (
    SELECT log_time, order_id, order_item_id, payment_sequential FROM order_log
    EXCEPT
    SELECT log_time, order_id, order_item_id, payment_sequential FROM order_landing
    WHERE load_timestamp BETWEEN log_time AND log_time + INTERVAL 5 MINUTE
)
WHERE COLUMNS(*) IS NOT NULL
