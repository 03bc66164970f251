-- Each log row with its place when rows are compared column by column, nulls first.
SELECT *,
       row_number() OVER (ORDER BY
           log_time, order_id NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST,
           order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
           order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
           order_estimated_delivery_date NULLS FIRST, payment_type NULLS FIRST,
           payment_sequential NULLS FIRST, payment_installments NULLS FIRST,
           payment_value NULLS FIRST, order_item_id NULLS FIRST,
           [coalesce('1' || x, '0') FOR x IN product_id] NULLS FIRST,
           [coalesce('1' || x, '0') FOR x IN seller_ids] NULLS FIRST,
           shipping_limit_date NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST
       ) AS place
FROM checked_log
