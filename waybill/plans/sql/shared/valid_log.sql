-- The log rows that the collector serves.
SELECT * EXCLUDE (errors) FROM checked_log WHERE errors = ''
