WITH runs AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, clock_minute) AS interval_start,
           sum(n)::BIGINT AS row_count, max(n) AS peak_minute_rows
    FROM (
        SELECT date_trunc('minute', load_timestamp) AS clock_minute, count(*) AS n
        FROM order_landing GROUP BY 1
    )
    GROUP BY 1
)
SELECT *, row_count > 40000 OR peak_minute_rows > 8000 AS over_capacity,
       coalesce(date_diff('minute', lag(interval_start) OVER in_time, interval_start) // 5 - 1, 0)
           AS idle_before,
       (sum(row_count) OVER in_time)::BIGINT AS rows_so_far
FROM runs
WINDOW in_time AS (ORDER BY interval_start)
