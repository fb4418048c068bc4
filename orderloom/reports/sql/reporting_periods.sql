SELECT purchase_year_month, count(*) AS orders,
       count(*) FILTER (delivered_at IS NULL
                        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable'))
           AS open_orders,
       count(DISTINCT purchase_date) AS days_with_orders, max(purchase_date) AS last_purchase_date,
       purchase_year_month = (SELECT max(purchase_year_month) FROM orders) AS is_latest,
       last_day(max(purchase_date)) <= (SELECT max(purchase_date) FROM orders) AS is_complete
FROM orders
WHERE purchased_at IS NOT NULL
GROUP BY purchase_year_month
