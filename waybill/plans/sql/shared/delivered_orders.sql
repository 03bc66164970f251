-- The latest complete row of each order, with its days and its score.
SELECT *, hours / 24 AS days, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM (
    SELECT * FROM complete_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_time DESC, id DESC) = 1
)
LEFT JOIN order_scores USING (order_id)
