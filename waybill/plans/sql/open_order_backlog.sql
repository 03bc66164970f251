WITH counted AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opens,
           order_delivered_customer_date::DATE AS closes
    FROM order_headers LEFT JOIN buyers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
      AND (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
),
days AS (
    SELECT customer_state, event_date, count(*) FILTER (kind = 'opens') AS opened,
           count(*) FILTER (kind = 'closes') AS closed
    FROM (UNPIVOT counted ON opens, closes INTO NAME kind VALUE event_date)
    GROUP BY ALL
)
SELECT *,
       (sum(opened - closed) OVER (PARTITION BY customer_state ORDER BY event_date))::BIGINT AS backlog
FROM days
