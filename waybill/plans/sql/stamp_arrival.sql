SELECT *, TIMESTAMP '2024-03-15' AS log_time FROM order_headers
