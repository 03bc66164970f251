SELECT seller_state, scored_orders, avg_review_score, overall_score,
       1.96 * spread / sqrt(scored_orders) AS margin,
       CASE WHEN round(abs(avg_review_score - overall_score), 6) <= round(margin, 6) THEN 'unclear'
            WHEN avg_review_score > overall_score THEN 'above' ELSE 'below'
       END AS verdict
FROM state_figures, (SELECT avg(score) AS overall_score, stddev_pop(score) AS spread FROM order_states)
WHERE scored_orders > 0
