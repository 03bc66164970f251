SELECT seller_state, orders, avg_delivery_days, avg_review_score FROM state_figures
