SELECT * FROM unlanded_records WHERE log_time > '2000-01-01' AND log_time <= '2024-03-15'
