WITH billed AS (SELECT order_id, sum(amount) AS amount FROM items GROUP BY ALL),
balances AS (
    SELECT coalesce(purchase_year_month, 'unknown') AS purchase_year_month,
           round_even(coalesce(p.amount, 0)::DOUBLE * 100, 0) AS paid_cents,
           round_even(coalesce(b.amount, 0)::DOUBLE * 100, 0) AS billed_cents,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN b.order_id IS NULL THEN 'no_items'
                WHEN p.order_id IS NULL THEN 'no_payments'
                WHEN paid_cents = billed_cents THEN 'matched'
                WHEN paid_cents > billed_cents THEN 'overpaid'
                ELSE 'underpaid' END AS outcome
    FROM orders o FULL JOIN billed b USING (order_id) FULL JOIN order_payments p USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT purchase_year_month, outcome, count(*) AS orders, sum(paid_cents) / 100 AS paid,
       sum(billed_cents) / 100 AS billed, sum(paid_cents - billed_cents) / 100 AS difference
FROM balances
GROUP BY ALL
