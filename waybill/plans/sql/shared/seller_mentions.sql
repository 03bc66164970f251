-- Each landing row with each distinct seller that it lists.
SELECT DISTINCT id, seller_id
FROM (SELECT id, unnest(json_extract_string(seller_ids, '$[*]')) AS seller_id FROM order_landing)
WHERE seller_id IS NOT NULL
