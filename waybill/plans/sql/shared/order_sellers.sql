-- Each delivered order with each seller that it lists, known or not.
SELECT * FROM delivered_orders JOIN seller_mentions USING (id)
