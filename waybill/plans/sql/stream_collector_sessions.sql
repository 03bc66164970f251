WITH gaps AS (
    SELECT load_timestamp, log_time,
           load_timestamp > lag(load_timestamp) OVER (ORDER BY load_timestamp) + INTERVAL 30 MINUTE
               AS starts_session
    FROM order_landing
)
SELECT min(load_timestamp) AS first_loaded_at, max(load_timestamp) AS last_loaded_at,
       count(*) AS row_count, min(log_time) AS oldest_log_time
FROM (SELECT *, count(*) FILTER (starts_session) OVER (ORDER BY load_timestamp) AS stretch FROM gaps)
GROUP BY stretch
