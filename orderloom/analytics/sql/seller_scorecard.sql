WITH shipments AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS deadline
    FROM items WHERE seller_id IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (handed_over_at > deadline) AS missed_deadlines,
       count(delivered_at) AS delivered_orders, sum(is_late_delivery)::BIGINT AS late_deliveries,
       count(score) AS reviewed_orders, avg(score) AS avg_review_score
FROM shipments JOIN orders USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY 1
