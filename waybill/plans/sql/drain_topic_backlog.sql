WITH waiting AS (
    SELECT row_number() OVER (ORDER BY arrived_at NULLS LAST, ack_id) AS place,
           NULL::BIGINT AS chunk_no, reason IS NULL AS usable, if(usable, m.order_id, NULL) AS order_id,
           if(usable, m.order_item_id, NULL) AS order_item_id,
           if(usable, m.payment_sequential, NULL) AS payment_sequential
    FROM (SELECT DISTINCT * FROM typed_messages) AS m LEFT JOIN message_arrivals USING (ack_id)
), published AS (
    SELECT row_number() OVER (ORDER BY log_time, order_id, order_item_id, payment_sequential) AS place,
           (place - 1) // 1000 + 1, true, nullif(order_id, ''), order_item_id, payment_sequential
    FROM valid_log
    WHERE log_time > '2000-01-01' AND log_time <= '2024-03-15'
), topic AS (
    SELECT row_number() OVER (ORDER BY chunk_no NULLS FIRST, place) AS position, *
    FROM (SELECT * FROM waiting UNION ALL SELECT * FROM published)
)
SELECT position, chunk_no, (position - 1) // 10000 + 1 AS pull_no, order_id, order_item_id,
       payment_sequential,
       CASE WHEN NOT usable THEN 'rejected'
            WHEN position > min(position)
                     OVER (PARTITION BY usable, order_id, order_item_id, payment_sequential)
              OR EXISTS (
                  SELECT 1 FROM order_landing AS l
                  WHERE l.order_id IS NOT DISTINCT FROM t.order_id
                    AND l.order_item_id IS NOT DISTINCT FROM t.order_item_id
                    AND l.payment_sequential IS NOT DISTINCT FROM t.payment_sequential
              ) THEN 'repeat'
            ELSE 'landed'
       END AS outcome
FROM topic AS t
