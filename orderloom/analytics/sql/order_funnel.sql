SELECT purchase_year_month, count(*) AS placed,
       count(coalesce(order_approved_at, handed_over_at, delivered_at)) AS approved,
       count(coalesce(handed_over_at, delivered_at)) AS handed_over,
       count(delivered_at) AS delivered,
       count(delivered_at) FILTER (order_id IN (SELECT order_id FROM reviews)) AS reviewed,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS canceled
FROM orders
WHERE purchased_at IS NOT NULL
GROUP BY 1
