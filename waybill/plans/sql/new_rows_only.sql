SELECT order_id, order_item_id, payment_sequential, ack_id, publish_time FROM added_messages
