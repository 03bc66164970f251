SELECT this.order_id, this.seller_id, count(past.order_id) AS recent_orders,
       avg(past.days) AS recent_avg_days
FROM order_sellers AS this
LEFT JOIN order_sellers AS past
  ON past.seller_id = this.seller_id
 AND past.order_delivered_customer_date >= this.order_purchase_timestamp - INTERVAL 720 HOUR
 AND past.order_delivered_customer_date < this.order_purchase_timestamp
WHERE this.seller_id <> ''
GROUP BY ALL
