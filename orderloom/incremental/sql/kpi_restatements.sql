WITH both_states AS (
    SELECT false AS is_restated, * FROM orders UNION ALL SELECT true, * FROM current_orders
), figures AS (
    UNPIVOT (
        SELECT is_restated, purchase_year_month,
               round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
               count(*) AS orders, count(DISTINCT customer_unique_id) AS unique_customers,
               sum(is_late_delivery) AS late_deliveries, count(delivered_at) AS delivered_orders,
               round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
               round_even(late_deliveries / greatest(delivered_orders, 1) * 100 * 100, 0) / 100
                   AS late_delivery_pct
        FROM both_states
        LEFT JOIN customers USING (customer_id)
        LEFT JOIN order_payments USING (order_id)
        WHERE purchased_at IS NOT NULL
        GROUP BY 1, 2
    ) ON COLUMNS(* EXCLUDE (is_restated, purchase_year_month)) INTO NAME kpi VALUE figure
)
SELECT purchase_year_month, kpi, max(figure) FILTER (NOT is_restated) AS reported,
       max(figure) FILTER (is_restated) AS restated
FROM figures
GROUP BY 1, 2
HAVING reported IS DISTINCT FROM restated
