WITH runs AS (
    SELECT DISTINCT load_timestamp,
           1 + (load_timestamp > '2024-03-05')::INT + (load_timestamp > '2024-03-09')::INT AS run_no
    FROM order_landing
)
SELECT *
FROM curated_rows
JOIN (SELECT *, max(load_timestamp) OVER (PARTITION BY run_no) AS cursor_after FROM runs)
USING (load_timestamp)
