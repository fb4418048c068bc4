SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       update_id AS last_update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM orders) THEN 'updated'
            ELSE 'inserted' END AS action
FROM current_orders
