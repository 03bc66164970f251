SELECT customer_state, nullif(p.payment_type, '') AS payment_type, count(*) AS payments,
       count(DISTINCT order_id) AS orders, sum(payment_value)::DECIMAL(20, 2) AS paid,
       avg(payment_installments) AS avg_installments,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS state_share
FROM (SELECT DISTINCT * FROM order_payments) AS p
JOIN order_headers USING (order_id)
LEFT JOIN buyers USING (customer_id)
GROUP BY 1, 2
