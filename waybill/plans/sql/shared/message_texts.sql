-- Each envelope with its record fields as text, and the two lists as JSON.
SELECT *,
       body ->> 'log_time' AS log_time, body ->> 'order_id' AS order_id,
       body ->> 'customer_id' AS customer_id, body ->> 'order_status' AS order_status,
       body ->> 'order_purchase_timestamp' AS order_purchase_timestamp,
       body ->> 'order_approved_at' AS order_approved_at,
       body ->> 'order_delivered_carrier_date' AS order_delivered_carrier_date,
       body ->> 'order_delivered_customer_date' AS order_delivered_customer_date,
       body ->> 'order_estimated_delivery_date' AS order_estimated_delivery_date,
       body ->> 'payment_type' AS payment_type, body ->> 'payment_sequential' AS payment_sequential,
       body ->> 'payment_installments' AS payment_installments,
       body ->> 'payment_value' AS payment_value, body ->> 'order_item_id' AS order_item_id,
       nullif((body -> 'product_id')::VARCHAR, 'null') AS product_id,
       nullif((body -> 'seller_ids')::VARCHAR, 'null') AS seller_ids,
       body ->> 'shipping_limit_date' AS shipping_limit_date, body ->> 'price' AS price,
       body ->> 'freight_value' AS freight_value
FROM message_bodies
