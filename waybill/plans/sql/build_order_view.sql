SELECT h.*, p.payment_type, p.payment_sequential, p.payment_installments, p.payment_value,
       i.order_item_id, m.product_id, m.seller_ids, i.shipping_limit_date, i.price, i.freight_value
FROM order_headers AS h
JOIN order_payments AS p USING (order_id)
JOIN order_items AS i USING (order_id)
JOIN (
    SELECT order_id, list_sort(list_distinct(list(product_id))) AS product_id,
           list_sort(list_distinct(list(seller_id))) AS seller_ids
    FROM order_items
    GROUP BY order_id
) AS m USING (order_id)
