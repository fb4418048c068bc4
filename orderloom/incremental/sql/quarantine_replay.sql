WITH children (table_name, order_id) AS (
    SELECT 'raw_order_items', order_id FROM items
    UNION ALL SELECT 'raw_order_payments', order_id FROM payments
    UNION ALL SELECT 'raw_order_reviews', order_id FROM reviews
)
SELECT table_name,
       CASE WHEN order_id IS NULL OR order_id IN (SELECT order_id FROM orders) THEN 'loaded'
            WHEN order_id IN (SELECT order_id FROM raw_order_updates) THEN 'released'
            ELSE 'waiting' END AS outcome,
       count(*) AS row_count, count(DISTINCT order_id) AS orders
FROM children
GROUP BY 1, 2
