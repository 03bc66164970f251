SELECT order_id, list_sort(list_distinct(list(product_id))) AS product_id,
       list_sort(list_distinct(list(seller_id))) AS seller_ids
FROM order_items
GROUP BY order_id
