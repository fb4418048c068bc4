WITH keys (table_name, key_id, key_number, has_null) AS (
    SELECT 'raw_order_items', order_id, order_item_id, order_id IS NULL OR order_item_id IS NULL
    FROM items
    UNION ALL
    SELECT 'raw_order_payments', order_id, payment_sequential,
           order_id IS NULL OR payment_sequential IS NULL
    FROM payments
    UNION ALL SELECT 'raw_order_reviews', review_id, NULL, review_id IS NULL FROM reviews
    UNION ALL SELECT 'raw_orders', order_id, NULL, order_id IS NULL FROM orders
    UNION ALL SELECT 'raw_customers', customer_id, NULL, customer_id IS NULL FROM customers
    UNION ALL SELECT 'raw_products', product_id, NULL, product_id IS NULL FROM products
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, seller_id IS NULL FROM sellers
)
SELECT table_name, key_id, key_number, if(has_null, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM keys
GROUP BY table_name, key_id, key_number, has_null
HAVING has_null OR count(*) > 1
