-- The place of each order among the n of its state, from the fastest.
SELECT order_id, seller_state, hours, days,
       row_number() OVER (PARTITION BY seller_state ORDER BY hours) AS place,
       count(*) OVER (PARTITION BY seller_state) AS n
FROM order_states
