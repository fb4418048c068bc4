WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS date
    FROM buyer_orders
)
SELECT date,
       count(DISTINCT customer_unique_id) FILTER (purchase_date > date - 7) AS active_7d,
       count(DISTINCT customer_unique_id) FILTER (purchase_date > date - 30) AS active_30d,
       count(DISTINCT customer_unique_id) AS active_90d
FROM days LEFT JOIN buyer_orders ON purchase_date BETWEEN date - 89 AND date
GROUP BY date
