WITH objects AS (SELECT DISTINCT ack_id, body FROM message_bodies WHERE body IS NOT NULL),
entries AS (
    SELECT e.key AS key_name, e.type, e.value::VARCHAR AS content
    FROM objects, json_each(body) AS e
    QUALIFY row_number() OVER (PARTITION BY ack_id, e.key ORDER BY e.id DESC) = 1
),
expected AS (SELECT column_name AS key_name, true AS known FROM (DESCRIBE order_log))
SELECT key_name, known IS TRUE AS known, count(type) AS present,
       (SELECT count(*) FROM objects) - count(type) AS absent,
       count(*) FILTER (type = 'NULL') AS null_values, count(*) FILTER (content = '""') AS empty_values
FROM entries FULL JOIN expected USING (key_name)
GROUP BY 1, 2
