SELECT id, round(payment_value, 2)::DECIMAL(11, 2) AS payment_value,
       round(price, 2)::DECIMAL(11, 2) AS price,
       round(freight_value, 2)::DECIMAL(11, 2) AS freight_value
FROM order_landing
