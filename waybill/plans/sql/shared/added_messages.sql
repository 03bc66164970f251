-- The rows that landing the waiting messages adds.
SELECT ack_id, TIMESTAMP '2024-03-15 12:00:00' AS load_timestamp, * EXCLUDE (ack_id, data, reason)
FROM typed_messages AS m
WHERE reason IS NULL
  AND NOT EXISTS (
      SELECT 1 FROM order_landing AS l
      WHERE l.order_id IS NOT DISTINCT FROM m.order_id
        AND l.order_item_id IS NOT DISTINCT FROM m.order_item_id
        AND l.payment_sequential IS NOT DISTINCT FROM m.payment_sequential
  )
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, payment_sequential
                           ORDER BY publish_time NULLS LAST, ack_id) = 1
