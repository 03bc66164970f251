WITH landed AS (
    SELECT log_time, nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
           nullif(order_status, '') AS order_status, order_purchase_timestamp,
           order_delivered_customer_date, nullif(payment_type, '') AS payment_type,
           payment_sequential, payment_installments, payment_value::DOUBLE AS payment_value,
           order_item_id, product_id,
           replace(to_json(seller_ids)::VARCHAR, '","', '", "') AS seller_ids, shipping_limit_date,
           price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
    FROM extract_records AS r
    WHERE order_purchase_timestamp IS NOT NULL AND len(product_id) = list_count(product_id)
    QUALIFY row_number() OVER (
        PARTITION BY r.order_id, order_item_id, payment_sequential
        ORDER BY r.customer_id, r.order_status, order_purchase_timestamp,
                 order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
                 order_delivered_customer_date NULLS FIRST,
                 order_estimated_delivery_date NULLS FIRST, r.payment_type, payment_installments,
                 r.payment_value, product_id, r.seller_ids, shipping_limit_date NULLS FIRST,
                 r.price, r.freight_value
    ) = 1
)
SELECT *,
       floor((epoch(date_trunc('second', order_delivered_customer_date))
              - epoch(date_trunc('second', order_purchase_timestamp))) / 3600)::BIGINT
           AS delivery_time
FROM landed
WHERE COLUMNS(*) IS NOT NULL
