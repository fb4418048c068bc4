WITH sequenced AS (
    SELECT *, lag(purchased_at) OVER (
                  PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS previous_at
    FROM buyer_orders
)
SELECT purchase_year_month, count(*) FILTER (previous_at IS NULL) AS new_buyers,
       count(DISTINCT customer_unique_id) - new_buyers AS returning_buyers,
       count(previous_at) AS repeat_orders,
       avg((epoch(purchased_at) - epoch(previous_at)) / 86400) AS avg_days_between
FROM sequenced
GROUP BY 1
