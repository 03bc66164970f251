WITH owed AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS due
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
),
settled AS (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(20, 2) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id
)
SELECT *, (coalesce(paid, 0) - coalesce(due, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid'
       END AS finding
FROM owed FULL JOIN settled USING (order_id)
WHERE due IS DISTINCT FROM paid
