SELECT order_id, customer_id, customer_zip_prefix, customer_city, customer_state, macro_region,
       lat, lng
FROM delivered_orders
LEFT JOIN buyers USING (customer_id)
LEFT JOIN state_regions ON geo_state = customer_state
LEFT JOIN zip_positions ON zip_prefix = customer_zip_prefix
