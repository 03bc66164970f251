WITH logged AS (
    SELECT log_time, (order_id, order_item_id, payment_sequential) AS record, count(*) AS in_log
    FROM order_log GROUP BY ALL
),
landed AS (
    SELECT log_time, (order_id, order_item_id, payment_sequential) AS record, count(*) AS in_landing
    FROM order_landing WHERE log_time IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('hour', coalesce(logged.log_time, landed.log_time)) AS log_hour,
       coalesce(sum(in_log), 0)::BIGINT AS log_rows,
       coalesce(sum(in_landing), 0)::BIGINT AS landing_rows,
       count(in_log + in_landing) AS in_both, count(*) - count(in_landing) AS only_in_log,
       count(*) - count(in_log) AS only_in_landing
FROM logged
FULL JOIN landed
  ON logged.log_time = landed.log_time AND logged.record IS NOT DISTINCT FROM landed.record
GROUP BY 1
