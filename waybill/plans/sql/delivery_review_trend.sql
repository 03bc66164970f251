SELECT (3 * floor(days / 3))::BIGINT AS from_days, count(*) AS orders,
       avg(days) AS avg_delivery_days, avg(score) AS avg_review_score,
       (SELECT nullif(corr(days, score), 'NaN') FROM delivered_orders) AS correlation
FROM delivered_orders
WHERE score IS NOT NULL
GROUP BY 1
