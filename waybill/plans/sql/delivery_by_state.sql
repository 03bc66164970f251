SELECT seller_state, count(*) AS orders, avg(days) AS avg_delivery_days, min(days) AS min_days,
       max(days) FILTER (place = (n + 1) // 2) AS median_days,
       max(days) FILTER (place = (9 * n + 9) // 10) AS p90_days, max(days) AS max_days
FROM ranked_order_states
GROUP BY seller_state
