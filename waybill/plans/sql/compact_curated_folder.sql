SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS row_count,
       count(DISTINCT order_id) AS orders, sum(hours)::BIGINT AS delivery_hours,
       max(load_timestamp) AS last_loaded_at
FROM complete_rows
GROUP BY 1
