-- The mean score of each reviewed order.
SELECT order_id, avg(review_score) AS score
FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews)
GROUP BY order_id
