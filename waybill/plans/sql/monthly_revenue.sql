WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id, order_item_id
                              ORDER BY log_time DESC, id DESC) = 1 AS is_item,
           row_number() OVER (PARTITION BY order_id, payment_sequential
                              ORDER BY log_time DESC, id DESC) = 1 AS is_payment
    FROM complete_rows
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) FILTER (is_item) AS item_count, count(*) FILTER (is_payment) AS payment_count,
       coalesce(sum(round(price, 2)) FILTER (is_item), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(round(freight_value, 2)) FILTER (is_item), 0)::DECIMAL(20, 2) AS freight,
       coalesce(sum(round(payment_value, 2)) FILTER (is_payment), 0)::DECIMAL(20, 2) AS paid
FROM marked
WHERE is_item OR is_payment
GROUP BY 1
