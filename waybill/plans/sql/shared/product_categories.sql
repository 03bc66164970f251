-- Each product with its English category where the current dictionary has one.
SELECT product_id, product_category_name,
       coalesce(english, product_category_name) AS category, english IS NOT NULL AS translated
FROM products
LEFT JOIN (
    SELECT nullif(f[1], '') AS product_category_name, min(nullif(f[2], '')) AS english
    FROM csv_fields
    WHERE file_name = 'static/categories_v2.csv'
    GROUP BY 1
) USING (product_category_name)
