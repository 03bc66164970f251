WITH shipments AS (
    SELECT order_id, seller_id, order_delivered_carrier_date AS handover,
           min(shipping_limit_date) AS deadline
    FROM order_items JOIN order_headers USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(*) AS shipments, count(*) FILTER (handover > deadline) AS breaches,
       breaches / count(*) AS breach_rate,
       (max(floor(epoch(date_trunc('second', handover) - date_trunc('second', deadline)) / 3600))
           FILTER (handover > deadline))::BIGINT AS worst_hours
FROM shipments
WHERE COLUMNS(*) IS NOT NULL
GROUP BY seller_id
