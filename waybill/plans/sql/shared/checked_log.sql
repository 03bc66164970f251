-- Each log row with the names of its failing fields.
SELECT *,
       concat_ws(',',
           CASE WHEN order_id IS NULL OR length(order_id) > 32 THEN 'order_id' END,
           CASE WHEN customer_id IS NULL OR length(customer_id) > 32 THEN 'customer_id' END,
           CASE WHEN order_status IS NULL THEN 'order_status' END,
           CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
           CASE WHEN payment_sequential IS NULL THEN 'payment_sequential' END,
           CASE WHEN payment_installments IS NULL THEN 'payment_installments' END,
           CASE WHEN payment_value IS NULL THEN 'payment_value' END,
           CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
           CASE WHEN len(product_id) > list_count(product_id) THEN 'product_id' END,
           CASE WHEN len(seller_ids) > list_count(seller_ids) THEN 'seller_ids' END,
           CASE WHEN price IS NULL THEN 'price' END,
           CASE WHEN freight_value IS NULL THEN 'freight_value' END
       ) AS errors
FROM order_log
