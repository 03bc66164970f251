SELECT nullif(f[1], '') AS product_category_name, nullif(f[2], '') AS product_category_name_english,
       count(*) FILTER (file_name = 'static/categories_v1.csv') AS old_rows,
       count(*) FILTER (file_name = 'static/categories_v2.csv') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN old_rows = new_rows THEN 'kept' ELSE 'recounted'
       END AS change_type
FROM csv_fields
WHERE file_name IN ('static/categories_v1.csv', 'static/categories_v2.csv')
GROUP BY 1, 2
