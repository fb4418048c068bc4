SELECT order_display_id, order_item_id, product_display_id, seller_display_id, shipping_limit_date,
       price, freight_value, order_id AS original_order_id, product_id AS original_product_id,
       seller_id AS original_seller_id, price + freight_value AS item_revenue
FROM items
LEFT JOIN order_ids USING (order_id)
LEFT JOIN product_ids USING (product_id)
LEFT JOIN seller_ids USING (seller_id)
