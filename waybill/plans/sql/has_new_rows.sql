SELECT EXISTS (SELECT 1 FROM order_landing WHERE load_timestamp > '2024-03-13') AS has_new_rows
