WITH latest AS (
    SELECT load_date, order_id, id, hours
    FROM (SELECT DISTINCT load_timestamp::DATE AS load_date FROM order_landing)
    JOIN complete_rows ON load_timestamp::DATE <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, order_id ORDER BY log_time DESC, id DESC) = 1
)
SELECT load_date, seller_state, count(*) AS orders, avg(hours / 24) AS avg_delivery_days,
       avg(score) AS avg_review_score
FROM latest
JOIN (SELECT DISTINCT id, seller_state FROM seller_mentions JOIN sellers USING (seller_id)) USING (id)
LEFT JOIN order_scores USING (order_id)
WHERE seller_state IS NOT NULL
GROUP BY ALL
