WITH links(link, target) AS (
    VALUES ('order_items.order_id', 'order_headers'), ('order_payments.order_id', 'order_headers'),
           ('order_items.seller_id', 'sellers'), ('order_landing.seller_ids', 'sellers'),
           ('order_landing.product_id', 'products'), ('order_landing.customer_id', 'buyers'),
           ('buyers.customer_zip_prefix', 'geo_points'), ('sellers.seller_zip_prefix', 'geo_points')
),
used(link, item) AS (
    SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'order_payments.order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items
    UNION ALL SELECT 'order_landing.seller_ids', unnest(seller_ids ->> '$[*]') FROM order_landing
    UNION ALL SELECT 'order_landing.product_id', unnest(product_id) FROM order_landing
    UNION ALL SELECT 'order_landing.customer_id', customer_id FROM order_landing
    UNION ALL SELECT 'buyers.customer_zip_prefix', customer_zip_prefix FROM buyers
    UNION ALL SELECT 'sellers.seller_zip_prefix', seller_zip_prefix FROM sellers
),
known(target, item) AS (
    SELECT 'order_headers', order_id FROM order_headers
    UNION SELECT 'sellers', seller_id FROM sellers
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'buyers', customer_id FROM buyers
    UNION SELECT 'geo_points', zip_prefix FROM geo_points
)
SELECT link, count(used.item) AS refs, count(used.item) - count(known.item) AS orphan_refs,
       count(DISTINCT used.item) FILTER (known.item IS NULL) AS orphan_values
FROM links
LEFT JOIN used USING (link)
LEFT JOIN known ON known.target = links.target AND known.item = used.item
GROUP BY link
