SELECT coalesce(state, 'unknown') AS state, count(DISTINCT customer_unique_id) AS unique_customers,
       count(*) AS orders, round_even(sum(paid)::DOUBLE * 100, 0) / 100 AS revenue,
       revenue / count(*) AS avg_order_value
FROM wide_orders
GROUP BY 1
