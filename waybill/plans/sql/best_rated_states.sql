SELECT (row_number() OVER (ORDER BY round(avg_review_score, 6) DESC, seller_state))::INT AS place,
       seller_state, scored_orders, avg_review_score
FROM state_figures
WHERE scored_orders > 0
QUALIFY place <= 3
