SELECT DISTINCT ack_id, publish_time, reason, data FROM typed_messages WHERE reason IS NOT NULL
