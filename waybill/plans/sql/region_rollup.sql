SELECT CASE grouping(macro_region, seller_state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'all'
       END AS grain,
       macro_region, seller_state, count(DISTINCT order_id) AS orders,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM (
    SELECT * REPLACE (coalesce(macro_region, 'unknown') AS macro_region)
    FROM order_states LEFT JOIN state_regions ON geo_state = seller_state
)
GROUP BY ROLLUP (macro_region, seller_state)
