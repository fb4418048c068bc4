SELECT date_trunc('hour', changed_at) AS hour_start, coalesce(order_status, 'unknown') AS order_status,
       count(*) AS updates, count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM raw_order_updates)
GROUP BY 1, 2
