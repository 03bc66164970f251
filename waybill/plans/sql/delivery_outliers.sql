SELECT order_id, seller_state, hours AS delivery_time, q3 + 3 * (q3 - q1) AS limit_hours
FROM order_states
JOIN (
    SELECT seller_state, max(hours) FILTER (place = (n + 3) // 4) AS q1,
           max(hours) FILTER (place = (3 * n + 3) // 4) AS q3
    FROM ranked_order_states
    GROUP BY seller_state
) USING (seller_state)
WHERE hours > q3 + 3 * (q3 - q1)
