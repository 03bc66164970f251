SELECT * FROM order_landing WHERE load_timestamp > '2024-03-07'
