SELECT order_display_id, customer_display_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, order_id AS original_order_id,
       customer_id AS original_customer_id, purchase_date, purchase_year_month, delivery_days,
       late_delivery_days, is_late_delivery
FROM orders JOIN order_ids USING (order_id) LEFT JOIN customer_ids USING (customer_id)
