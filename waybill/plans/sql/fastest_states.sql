SELECT (row_number() OVER (ORDER BY round(avg_delivery_days, 6), seller_state))::INT AS place,
       seller_state, orders, avg_delivery_days
FROM state_figures
QUALIFY place <= 3
