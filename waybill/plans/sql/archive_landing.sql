SELECT if(load_timestamp <= '2024-03-13', 'archive', 'live') AS store, ack_id, load_timestamp,
       publish_time, log_time, order_id, order_item_id, payment_sequential
FROM (SELECT * FROM order_landing UNION ALL BY NAME SELECT * FROM added_messages)
