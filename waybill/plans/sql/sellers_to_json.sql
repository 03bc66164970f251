SELECT log_time, order_id, order_item_id, payment_sequential,
       CASE WHEN seller_ids IS NULL THEN 'null' ELSE concat(
           '[', array_to_string([coalesce(to_json(s)::VARCHAR, 'null') FOR s IN seller_ids], ', '), ']'
       ) END AS seller_ids
FROM order_log
