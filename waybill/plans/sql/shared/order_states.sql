-- Each delivered order with each state that its known sellers are in.
SELECT *
FROM delivered_orders
JOIN (
    SELECT id, seller_state, count(*) AS seller_count
    FROM seller_mentions JOIN sellers USING (seller_id)
    WHERE seller_state IS NOT NULL
    GROUP BY ALL
) USING (id)
