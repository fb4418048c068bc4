WITH live AS (
    FROM orders
    WHERE purchased_at IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS date
    FROM live
)
SELECT date, count(order_id) AS open_orders,
       count(*) FILTER (estimated_at::DATE <= date) AS overdue_orders
FROM days
LEFT JOIN live ON purchase_date <= date AND date < coalesce(delivered_at::DATE, DATE '9999-01-01')
GROUP BY date
