SELECT * REPLACE (payment_value::DOUBLE AS payment_value, price::DOUBLE AS price,
                  freight_value::DOUBLE AS freight_value)
FROM order_landing
