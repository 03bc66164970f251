SELECT * EXCLUDE (id, order_approved_at, order_delivered_carrier_date,
                  order_estimated_delivery_date, ordering_key, delivery_attempt, hours)
FROM complete_rows
