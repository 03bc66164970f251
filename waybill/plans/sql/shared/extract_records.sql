-- The records of the order lines that have no fault.
SELECT file_name, line_no, TIMESTAMP '2024-03-15' AS log_time, f[1] AS order_id,
       f[2] AS customer_id, f[3] AS order_status,
       try_cast(f[4] AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(f[5] AS TIMESTAMP) AS order_approved_at,
       try_cast(f[6] AS TIMESTAMP) AS order_delivered_carrier_date,
       try_cast(f[7] AS TIMESTAMP) AS order_delivered_customer_date,
       try_cast(f[8] AS TIMESTAMP) AS order_estimated_delivery_date,
       f[9] AS payment_type, try_cast(f[10] AS INTEGER) AS payment_sequential,
       try_cast(f[11] AS INTEGER) AS payment_installments,
       try_cast(f[12] AS DECIMAL(10, 2)) AS payment_value,
       try_cast(f[13] AS INTEGER) AS order_item_id, product_id, seller_ids,
       try_cast(f[16] AS TIMESTAMP) AS shipping_limit_date,
       try_cast(f[17] AS DECIMAL(10, 2)) AS price,
       try_cast(f[18] AS DECIMAL(10, 2)) AS freight_value
FROM extract_lists
ANTI JOIN extract_faults USING (file_name, line_no)
