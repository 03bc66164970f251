SELECT max(load_timestamp) AS high_water_mark FROM order_landing
