SELECT id, ack_id, publish_time, log_time, order_id, order_item_id, payment_sequential,
       count(*) OVER same_record AS copies, max(load_timestamp) OVER same_record AS last_loaded_at
FROM order_landing
WINDOW same_record AS (
    PARTITION BY log_time, order_id, customer_id, order_status, order_purchase_timestamp,
        order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
        order_estimated_delivery_date, payment_type, payment_sequential, payment_installments,
        payment_value, order_item_id, product_id, seller_ids, shipping_limit_date, price,
        freight_value
)
QUALIFY row_number() OVER (same_record ORDER BY publish_time NULLS LAST, ack_id NULLS LAST, id) = 1
