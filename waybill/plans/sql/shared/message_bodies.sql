-- Each envelope with its JSON object as body, or with the stage at which decoding fails.
SELECT * EXCLUDE (bytes, content),
       CASE WHEN coalesce(data, '') = '' THEN 'no_data'
            WHEN bytes IS NULL THEN 'base64'
            WHEN content IS NULL THEN 'utf8'
            WHEN body IS NULL THEN 'json'
       END AS failed_stage
FROM (
    SELECT *, CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS body
    FROM (
        SELECT *, try(decode(bytes)) AS content
        FROM (
            SELECT ack_id, message.data, message.publish_time, message.ordering_key,
                   try(from_base64(message.data)) AS bytes
            FROM order_messages
        )
    )
)
