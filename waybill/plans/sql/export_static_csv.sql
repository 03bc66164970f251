SELECT *, (SELECT count(*) FROM geo_points WHERE zip_prefix = customer_zip_prefix) AS geo_rows
FROM buyers
