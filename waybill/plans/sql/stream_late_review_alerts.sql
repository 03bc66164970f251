SELECT DISTINCT review_id,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
       order_id, review_score
FROM order_reviews JOIN order_landing USING (order_id)
WHERE review_score <= 2 AND days_late >= 1
