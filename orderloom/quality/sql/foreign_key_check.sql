WITH orphans (child_table, key_column, missing_id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id FROM items ANTI JOIN orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id FROM items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id FROM items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_order_payments', 'order_id', order_id FROM payments ANTI JOIN orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', order_id FROM reviews ANTI JOIN orders USING (order_id)
)
SELECT *, count(*) AS row_count, key_column <> 'customer_id' AS blocks_load
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
