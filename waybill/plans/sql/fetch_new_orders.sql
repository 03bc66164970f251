SELECT * FROM valid_log WHERE log_time > '2024-03-13' AND log_time <= '2024-03-15'
