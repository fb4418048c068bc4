WITH touched AS (
    SELECT purchase_year_month FROM current_orders WHERE update_id IS NOT NULL
    UNION SELECT purchase_year_month FROM orders SEMI JOIN raw_order_updates USING (order_id)
)
SELECT purchase_year_month, round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS unique_customers,
       sum(is_late_delivery)::BIGINT AS late_deliveries, count(delivered_at) AS delivered_orders,
       round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
       round_even(late_deliveries / greatest(delivered_orders, 1) * 100 * 100, 0) / 100
           AS late_delivery_pct,
       coalesce(purchase_year_month IN (FROM touched), false) AS refreshed
FROM current_orders LEFT JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY purchase_year_month
