WITH followed AS (
    SELECT purchase_year_month, delivery_days,
           coalesce(delivery_days, max(purchase_date) OVER () - purchase_date) AS waited
    FROM orders
    WHERE purchased_at IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND (order_status IS DISTINCT FROM 'delivered' OR delivery_days IS NOT NULL)
), steps AS (
    SELECT purchase_year_month, days, count(*) AS waiting,
           count(*) FILTER (delivery_days = days) AS delivered
    FROM (SELECT DISTINCT purchase_year_month, delivery_days::INT AS days FROM followed)
    JOIN followed USING (purchase_year_month)
    WHERE days BETWEEN 0 AND waited
    GROUP BY 1, 2
)
SELECT *, 100 - 100 * product(1 - delivered / waiting) OVER by_day AS delivered_pct
FROM steps
WINDOW by_day AS (PARTITION BY purchase_year_month ORDER BY days)
