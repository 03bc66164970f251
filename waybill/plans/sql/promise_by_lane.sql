SELECT seller_state, customer_state, count(*) AS orders, avg(promised) AS avg_promised_days,
       avg((taken > promised)::INT) AS late_share,
       list(taken ORDER BY taken)[(19 * count(*) + 19) // 20]::INT AS safe_days
FROM (
    SELECT *, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS taken,
           order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised
    FROM order_states LEFT JOIN buyers USING (customer_id)
)
WHERE promised IS NOT NULL
GROUP BY seller_state, customer_state
