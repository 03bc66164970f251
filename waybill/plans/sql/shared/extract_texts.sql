-- The 18 fields of each order line as text. A missing field is empty.
SELECT file_name, line_no, coalesce(COLUMNS(* EXCLUDE (file_name, line_no, too_few_fields)), ''),
       too_few_fields
FROM (
    SELECT file_name, line_no, f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status,
           f[4] AS order_purchase_timestamp, f[5] AS order_approved_at,
           f[6] AS order_delivered_carrier_date, f[7] AS order_delivered_customer_date,
           f[8] AS order_estimated_delivery_date, f[9] AS payment_type, f[10] AS payment_sequential,
           f[11] AS payment_installments, f[12] AS payment_value, f[13] AS order_item_id,
           f[14] AS product_id, f[15] AS seller_ids, f[16] AS shipping_limit_date, f[17] AS price,
           f[18] AS freight_value, len(f) < 18 AS too_few_fields
    FROM csv_fields
    WHERE file_name LIKE 'orders/%'
)
