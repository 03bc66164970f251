-- Each data line of the CSV files with its unquoted fields, f.
SELECT *,
       list_transform(
           regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''),
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
       ) AS f
FROM csv_lines
WHERE line_no > 1 AND line_text NOT IN ('', chr(13))
