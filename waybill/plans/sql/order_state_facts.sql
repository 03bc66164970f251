SELECT order_id, seller_state, seller_count, customer_id,
       order_purchase_timestamp::DATE AS purchase_date, hours AS delivery_time, score AS review_score
FROM order_states
