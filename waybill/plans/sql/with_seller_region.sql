SELECT order_id, hours AS delivery_time, seller_state, seller_count FROM order_states
