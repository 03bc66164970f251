SELECT * FROM added_messages
