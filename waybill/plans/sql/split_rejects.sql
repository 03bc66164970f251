SELECT coalesce(reason, 'usable') AS outcome, count(*) AS messages FROM typed_messages GROUP BY 1
