SELECT count(*) AS states, count(avg_review_score) AS scored_states,
       count(*) FILTER (round(avg_review_score, 6) >= 4.2) AS satisfied_states,
       satisfied_states / nullif(scored_states, 0) AS satisfied_share
FROM state_figures
