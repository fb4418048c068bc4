SELECT coalesce(state, 'unknown') AS state, count(*) AS orders,
       count(delivered_at) AS delivered_orders, sum(is_late_delivery)::BIGINT AS late_deliveries,
       round_even(late_deliveries / greatest(delivered_orders, 1) * 100 * 100, 0) / 100
           AS late_delivery_pct,
       round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days
FROM wide_orders
GROUP BY 1
