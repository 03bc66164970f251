(SELECT 'lowest_rated' AS extreme, seller_state, avg_review_score AS mean_value FROM state_figures
 WHERE scored_orders > 0 ORDER BY round(avg_review_score, 6), seller_state LIMIT 1)
UNION ALL
(SELECT 'slowest', seller_state, avg_delivery_days FROM state_figures
 ORDER BY round(avg_delivery_days, 6) DESC, seller_state LIMIT 1)
UNION ALL
(SELECT 'fastest', seller_state, avg_delivery_days FROM state_figures
 ORDER BY round(avg_delivery_days, 6), seller_state LIMIT 1)
