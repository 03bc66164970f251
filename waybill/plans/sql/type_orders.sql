SELECT * EXCLUDE (log_time) FROM extract_records
