SELECT ack_id, message.* FROM order_messages
