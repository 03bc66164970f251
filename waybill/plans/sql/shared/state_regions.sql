-- The macro-region of each state.
SELECT geo_state, min(macro_region) AS macro_region FROM geo_points GROUP BY geo_state
