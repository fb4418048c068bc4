WITH cohorts AS (SELECT customer_unique_id, min(purchase_date) AS joined FROM buyer_orders GROUP BY 1),
activity AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month,
           datediff('month', joined, purchase_date)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS buyers, count(*) AS orders,
           round_even(sum(paid)::DOUBLE * 100, 0) / 100 AS revenue
    FROM buyer_orders JOIN cohorts USING (customer_unique_id)
    GROUP BY 1, 2
)
SELECT *, 100 * buyers / max(buyers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month)
              AS retention_pct
FROM activity
