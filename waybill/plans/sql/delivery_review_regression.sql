SELECT seller_state, count(*) AS scored_orders,
       CASE WHEN count(DISTINCT days) > 1 THEN round(regr_slope(score, days), 9) END AS slope,
       CASE WHEN count(DISTINCT days) > 1 THEN round(regr_intercept(score, days), 9) END AS intercept,
       CASE WHEN count(DISTINCT days) > 1 AND count(DISTINCT score) > 1
            THEN round(corr(score, days) ^ 2, 9)
       END AS r_squared
FROM order_states
WHERE score IS NOT NULL
GROUP BY seller_state
