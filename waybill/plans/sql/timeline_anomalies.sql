SELECT id, anomaly, order_id
FROM (
    UNPIVOT (
        SELECT id, order_id,
               order_approved_at < order_purchase_timestamp AS approved_before_purchase,
               order_delivered_carrier_date < order_approved_at AS carrier_before_approved,
               order_delivered_customer_date < order_delivered_carrier_date AS delivery_before_carrier,
               order_delivered_customer_date < order_purchase_timestamp AS delivery_before_purchase,
               order_status = 'delivered' AND order_delivered_customer_date IS NULL
                   AS delivered_without_date,
               coalesce(order_status, '') <> 'delivered' AND order_delivered_customer_date IS NOT NULL
                   AS date_without_delivered
        FROM order_landing
    ) ON COLUMNS(* EXCLUDE (id, order_id)) INTO NAME anomaly VALUE holds
)
WHERE holds
