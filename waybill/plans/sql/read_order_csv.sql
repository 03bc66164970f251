SELECT * FROM extract_texts
