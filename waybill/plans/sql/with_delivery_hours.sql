SELECT id, order_id, order_purchase_timestamp, order_delivered_customer_date,
       floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 3600)::BIGINT
           AS delivery_time
FROM order_landing
