SELECT * FROM order_log AS g
WHERE log_time <= '2024-03-13'
  AND NOT EXISTS (
      SELECT 1 FROM order_landing AS l
      WHERE l.order_id IS NOT DISTINCT FROM g.order_id
        AND l.order_item_id IS NOT DISTINCT FROM g.order_item_id
        AND l.payment_sequential IS NOT DISTINCT FROM g.payment_sequential
  )
