SELECT file_name, line_no, product_id FROM extract_lists
