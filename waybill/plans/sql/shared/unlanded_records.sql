-- The first logged valid record of each key that has not landed, in the landing table's types.
SELECT * EXCLUDE (place)
FROM landable_records AS m
WHERE NOT EXISTS (
    SELECT 1 FROM order_landing AS l
    WHERE l.order_id IS NOT DISTINCT FROM m.order_id
      AND l.order_item_id = m.order_item_id AND l.payment_sequential = m.payment_sequential
)
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, payment_sequential ORDER BY place) = 1
