SELECT replace(outcome, 'loaded', 'accepted') AS outcome, count(*) AS row_count,
       count(DISTINCT order_id) AS orders,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM child_outcomes
WHERE table_name = 'fact_order_items'
GROUP BY 1
