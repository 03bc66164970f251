SELECT * EXCLUDE (file_name, line_no) FROM extract_records
