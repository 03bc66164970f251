WITH versions AS (
    SELECT *, false AS is_new FROM order_landing
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM added_messages
),
complete AS (
    SELECT * FROM versions
    WHERE COLUMNS(* EXCLUDE (id, ordering_key, delivery_attempt, order_approved_at,
                             order_delivered_carrier_date, order_estimated_delivery_date)) IS NOT NULL
),
latest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY log_time DESC, is_new DESC, id DESC, ack_id DESC) = 1
),
in_states AS (
    SELECT DISTINCT order_id, seller_state, is_new,
           floor((epoch(date_trunc('second', order_delivered_customer_date))
                  - epoch(date_trunc('second', order_purchase_timestamp))) / 3600) / 24 AS days
    FROM (SELECT *, unnest(json_extract_string(seller_ids, '$[*]')) AS seller_id FROM latest)
    JOIN sellers USING (seller_id)
    WHERE seller_state IS NOT NULL
)
SELECT seller_state, count(*) AS orders, avg(days) AS avg_delivery_days,
       avg(score) AS avg_review_score, count(*) FILTER (is_new) AS new_orders
FROM in_states LEFT JOIN order_scores USING (order_id)
GROUP BY seller_state
