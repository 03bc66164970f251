-- Each valid log row in the landing table's types, with its place in the log's order.
SELECT * EXCLUDE (errors) REPLACE (
    nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
    nullif(order_status, '') AS order_status, nullif(payment_type, '') AS payment_type,
    payment_value::DECIMAL(12, 4) AS payment_value, price::DECIMAL(12, 4) AS price,
    freight_value::DECIMAL(12, 4) AS freight_value,
    coalesce(replace(to_json(seller_ids)::VARCHAR, '","', '", "'), 'null') AS seller_ids
)
FROM ordered_log
WHERE errors = ''
