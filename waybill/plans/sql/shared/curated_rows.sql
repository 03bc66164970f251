-- The rows of the warehouse.
SELECT ack_id, load_timestamp, log_time, order_id, customer_id, order_status,
       order_purchase_timestamp, order_delivered_customer_date, payment_type, payment_sequential,
       payment_installments, round(payment_value, 2)::DOUBLE AS payment_value, order_item_id,
       product_id, seller_ids, shipping_limit_date, round(price, 2)::DOUBLE AS price,
       round(freight_value, 2)::DOUBLE AS freight_value, publish_time, hours AS delivery_time
FROM complete_rows
