-- Each envelope with its record in landing types. A value that is lost on the way did not fit.
SELECT * EXCLUDE (failed_stage, offered),
       coalesce(failed_stage, CASE WHEN offered > list_count([
           log_time::VARCHAR, order_purchase_timestamp::VARCHAR, order_approved_at::VARCHAR,
           order_delivered_carrier_date::VARCHAR, order_delivered_customer_date::VARCHAR,
           order_estimated_delivery_date::VARCHAR, payment_sequential::VARCHAR,
           payment_installments::VARCHAR, payment_value::VARCHAR, order_item_id::VARCHAR,
           product_id::VARCHAR, shipping_limit_date::VARCHAR, price::VARCHAR, freight_value::VARCHAR
       ]) THEN 'field' END) AS reason
FROM (
    SELECT ack_id, try_cast(t.log_time AS TIMESTAMP) AS log_time,
           nullif(t.order_id, '') AS order_id, nullif(t.customer_id, '') AS customer_id,
           nullif(t.order_status, '') AS order_status,
           try_cast(t.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
           try_cast(t.order_approved_at AS TIMESTAMP) AS order_approved_at,
           try_cast(t.order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
           try_cast(t.order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
           try_cast(t.order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
           nullif(t.payment_type, '') AS payment_type,
           try_cast(regexp_extract(t.payment_sequential, '^ *[+-]?\d+ *$') AS INTEGER)
               AS payment_sequential,
           try_cast(regexp_extract(t.payment_installments, '^ *[+-]?\d+ *$') AS INTEGER)
               AS payment_installments,
           try_cast(t.payment_value AS DECIMAL(12, 4)) AS payment_value,
           try_cast(regexp_extract(t.order_item_id, '^ *[+-]?\d+ *$') AS INTEGER) AS order_item_id,
           CASE WHEN t.product_id LIKE '[%' THEN t.product_id ->> '$[*]' END AS product_id,
           CASE WHEN t.seller_ids LIKE '[%'
                THEN '[' || coalesce(array_to_string(t.seller_ids -> '$[*]', ', '), '') || ']'
                ELSE coalesce(nullif(t.seller_ids, '""'), 'null')
           END AS seller_ids,
           try_cast(t.shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
           try_cast(t.price AS DECIMAL(12, 4)) AS price,
           try_cast(t.freight_value AS DECIMAL(12, 4)) AS freight_value,
           publish_time, ordering_key, data, failed_stage,
           len([x FOR x IN [
               t.log_time, t.order_purchase_timestamp, t.order_approved_at,
               t.order_delivered_carrier_date, t.order_delivered_customer_date,
               t.order_estimated_delivery_date, t.payment_sequential, t.payment_installments,
               t.payment_value, t.order_item_id, nullif(t.product_id, '""'), t.shipping_limit_date,
               t.price, t.freight_value
           ] IF x <> '']) AS offered
    FROM message_texts AS t
)
