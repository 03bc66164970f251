SELECT * EXCLUDE (data, reason) FROM typed_messages WHERE reason IS NULL
