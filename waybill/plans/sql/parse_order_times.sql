SELECT file_name, line_no,
       try_cast(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date
FROM extract_texts
