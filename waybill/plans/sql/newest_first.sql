SELECT id,
       row_number() OVER (ORDER BY publish_time DESC NULLS FIRST, ack_id NULLS FIRST, id) AS row_no,
       publish_time, ack_id, load_timestamp, order_id
FROM order_landing
