SELECT * FROM curated_rows
WHERE load_timestamp <= '2024-03-06' OR (publish_time > '2024-03-04' AND publish_time <= '2024-03-08')
