WITH timed AS (
    SELECT seller_state,
           order_purchase_timestamp <= order_approved_at
               AND order_approved_at <= order_delivered_carrier_date
               AND order_delivered_carrier_date <= order_delivered_customer_date AS usable,
           [epoch(date_trunc('second', t)) FOR t IN [
               order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date
           ]] AS step
    FROM order_states
)
SELECT seller_state, count(*) AS orders, count(*) FILTER (usable) AS usable_orders,
       avg((step[2] - step[1]) / 3600) FILTER (usable) AS approval_hours,
       avg((step[3] - step[2]) / 3600) FILTER (usable) AS handling_hours,
       avg((step[4] - step[3]) / 3600) FILTER (usable) AS transit_hours
FROM timed
GROUP BY seller_state
