-- Each order line with its two lists read.
SELECT *,
       CASE WHEN regexp_full_match(f[14], '\{\s*\}') THEN []
            WHEN f[14] LIKE '{%}' THEN [
                CASE WHEN x LIKE '"%"' THEN x[2:-2] ELSE nullif(x, 'NULL') END
                FOR x IN [trim(y, E' \t') FOR y IN string_split(f[14][2:-2], ',')]
            ]
       END AS product_id,
       CASE WHEN f[15] LIKE '{%}' AND NOT regexp_full_match(f[15], '\{\s*\}')
            THEN [trim(y, E' \t') FOR y IN string_split(f[15][2:-2], ',')]
            ELSE []
       END AS seller_ids
FROM csv_fields
WHERE file_name LIKE 'orders/%'
