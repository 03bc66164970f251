SELECT clock, cursor_at, count(reading) > 0 AS has_new_rows, count(reading) AS new_rows,
       coalesce(max(reading), cursor_at) AS next_cursor
FROM (
    SELECT *
    FROM (VALUES ('load_timestamp'), ('log_time')) AS clocks(clock),
         (SELECT unnest(['2000-01-01', '2024-03-13', '2024-04-01'])::TIMESTAMP AS cursor_at)
)
LEFT JOIN (
    SELECT 'load_timestamp' AS name, load_timestamp AS reading FROM order_landing
    UNION ALL
    SELECT 'log_time', log_time FROM order_landing
) ON name = clock AND reading > cursor_at
GROUP BY clock, cursor_at
