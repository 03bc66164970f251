SELECT *, load_timestamp::DATE AS load_date FROM curated_rows
