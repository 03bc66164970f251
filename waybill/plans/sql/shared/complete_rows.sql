-- The landing rows that curation keeps, with their whole hours from purchase to delivery.
SELECT *,
       floor((epoch(date_trunc('second', order_delivered_customer_date))
              - epoch(date_trunc('second', order_purchase_timestamp))) / 3600)::BIGINT AS hours
FROM order_landing
WHERE COLUMNS(* EXCLUDE (ordering_key, delivery_attempt, order_approved_at,
                         order_delivered_carrier_date, order_estimated_delivery_date)) IS NOT NULL
