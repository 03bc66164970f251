SELECT file_name, line_no, seller_ids FROM extract_lists
