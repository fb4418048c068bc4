SELECT order_id, order_status, purchase_year_month, delivery_days, late_delivery_days,
       is_late_delivery, update_id AS last_update_id
FROM current_orders
