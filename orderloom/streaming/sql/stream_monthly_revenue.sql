SELECT coalesce(purchase_year_month, 'unknown') AS purchase_year_month, count(*) AS payments,
       count(DISTINCT order_id) AS paid_orders,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM payments LEFT JOIN orders USING (order_id)
GROUP BY 1
