SELECT file_name, line_no,
       CASE WHEN regexp_matches(COLUMNS('^.*_(?:timestamp|at|date)$'), '\S')
            THEN COLUMNS('^.*_(?:timestamp|at|date)$')
       END
FROM extract_texts
