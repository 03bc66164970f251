SELECT *,
       (SELECT avg(days) FROM order_states AS o
        WHERE o.seller_state = m.seller_state
          AND date_diff('month', o.purchase_month, m.purchase_month) = 1) AS previous_days,
       (SELECT avg(days) FROM order_states AS o
        WHERE o.seller_state = m.seller_state
          AND date_diff('month', o.purchase_month, m.purchase_month) BETWEEN 0 AND 2) AS trailing_days
FROM (
    SELECT seller_state, purchase_month, count(*) AS orders, avg(days) AS avg_delivery_days,
           avg(score) AS avg_review_score
    FROM order_states
    GROUP BY ALL
) AS m
