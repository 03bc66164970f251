-- The first fault of each order line that has one.
SELECT file_name, line_no, line_text,
       CASE WHEN len(f) < 18 THEN 'too_few_fields' ELSE arg_min(name, place) END AS reason
FROM csv_fields,
     (VALUES (1, 'order_id', 'id'), (2, 'customer_id', 'id'),
             (4, 'order_purchase_timestamp', 'time'), (5, 'order_approved_at', 'time'),
             (6, 'order_delivered_carrier_date', 'time'),
             (7, 'order_delivered_customer_date', 'time'),
             (8, 'order_estimated_delivery_date', 'time'), (10, 'payment_sequential', 'integer'),
             (11, 'payment_installments', 'integer'), (12, 'payment_value', 'amount'),
             (13, 'order_item_id', 'integer'), (14, 'product_id', 'list'),
             (16, 'shipping_limit_date', 'time'), (17, 'price', 'amount'),
             (18, 'freight_value', 'amount')) AS layout(place, name, kind)
WHERE file_name LIKE 'orders/%'
  AND (CASE kind
      WHEN 'id' THEN length(f[place]) <= 32
      WHEN 'list' THEN f[place] LIKE '{%}'
      WHEN 'time' THEN regexp_full_match(f[place], '\s*')
          OR regexp_full_match(f[place], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?')
          AND try_cast(f[place] AS TIMESTAMP) IS NOT NULL
      WHEN 'integer' THEN regexp_full_match(f[place], ' *[+-]?\d+ *')
          AND try_cast(f[place] AS INTEGER) IS NOT NULL
      WHEN 'amount' THEN try_cast(f[place] AS DECIMAL(10, 2)) IS NOT NULL
  END) IS NOT TRUE
GROUP BY file_name, line_no, line_text, f
