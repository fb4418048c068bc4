SELECT purchase_year_month, coalesce(payment_type, 'unknown') AS payment_type,
       count(*) AS payments, count(DISTINCT order_id) AS orders,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM payments JOIN orders USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY 1, 2
