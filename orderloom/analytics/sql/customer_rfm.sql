WITH buyers AS (
    SELECT customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(*) AS orders, round_even(sum(paid)::DOUBLE * 100, 0) / 100 AS revenue
    FROM buyer_orders
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
