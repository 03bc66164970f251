WITH cells AS (
    UNPIVOT (
        SELECT id, load_timestamp::DATE AS load_date, order_status AS status,
               COLUMNS(* EXCLUDE (id, ordering_key, delivery_attempt, order_approved_at,
                                  order_delivered_carrier_date, order_estimated_delivery_date)) IS NULL
        FROM order_landing
    ) ON COLUMNS(* EXCLUDE (id, load_date, status)) INTO NAME column_name VALUE is_null
)
SELECT load_date, status AS order_status, column_name, count(*) AS group_rows,
       count(*) FILTER (nulls_in_row > 0) AS dropped_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (is_null AND nulls_in_row = 1) AS sole_cause_rows
FROM (SELECT *, sum(is_null::INT) OVER (PARTITION BY id) AS nulls_in_row FROM cells)
GROUP BY load_date, status, column_name
HAVING null_rows > 0
