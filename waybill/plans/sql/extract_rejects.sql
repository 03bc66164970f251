SELECT file_name, line_no, reason, line_text FROM extract_faults
