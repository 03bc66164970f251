SELECT order_id, hours AS delivery_time, score AS review_score FROM delivered_orders
