SELECT * FROM unlanded_records WHERE log_time <= '2024-03-13'
