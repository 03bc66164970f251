WITH RECURSIVE known AS (
    SELECT * FROM seller_mentions SEMI JOIN sellers USING (seller_id)
),
links AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS partner
    FROM known AS a JOIN known AS b ON a.id = b.id AND a.seller_id <> b.seller_id
),
labels(seller_id, network_id) USING KEY (seller_id) AS (
    SELECT seller_id, seller_id FROM sellers
    UNION ALL
    SELECT links.partner, min(changed.network_id)
    FROM labels AS changed
    JOIN links USING (seller_id)
    JOIN recurring.labels AS held ON held.seller_id = links.partner
    WHERE changed.network_id < held.network_id
    GROUP BY links.partner
)
SELECT seller_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
       (SELECT count(*) FROM links WHERE links.seller_id = labels.seller_id) AS partners
FROM labels
