SELECT seller_state, orders, avg_delivery_days, avg_review_score,
       days > 15 OR (score < 4.2) IS TRUE AS needs_improvement,
       days <= 12 AND (score >= 4.2) IS TRUE AS is_model,
       days > 15 AND (score >= 4.2) IS TRUE AS slow_but_liked
FROM (
    SELECT *, round(avg_delivery_days, 6) AS days, round(avg_review_score, 6) AS score
    FROM state_figures
)
