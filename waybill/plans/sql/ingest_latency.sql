WITH lags AS (
    UNPIVOT (
        SELECT load_timestamp::DATE AS load_date,
               epoch_us(publish_time) - epoch_us(log_time) AS publish,
               epoch_us(load_timestamp) - epoch_us(publish_time) AS "load",
               epoch_us(load_timestamp) - epoch_us(log_time) AS total
        FROM order_landing
    ) ON publish, "load", total INTO NAME stage VALUE lag
)
SELECT load_date, stage, count(*) AS row_count, count(*) FILTER (lag < 0) AS negative_rows,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_micros,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_micros, max(lag) AS max_micros
FROM lags
GROUP BY load_date, stage
