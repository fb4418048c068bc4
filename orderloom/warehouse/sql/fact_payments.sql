SELECT order_display_id, payment_sequential, payment_type, payment_installments, payment_value,
       order_id AS original_order_id
FROM payments LEFT JOIN order_ids USING (order_id)
