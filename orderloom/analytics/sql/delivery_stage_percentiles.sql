WITH durations AS (
    UNPIVOT (
        SELECT purchase_year_month,
               datediff('second', purchased_at, order_approved_at) AS approval,
               datediff('second', order_approved_at, handed_over_at) AS handover,
               datediff('second', handed_over_at, delivered_at) AS transit,
               datediff('second', purchased_at, delivered_at) AS total
        FROM orders WHERE purchased_at IS NOT NULL
    ) ON approval, handover, transit, total INTO NAME stage VALUE seconds
)
SELECT purchase_year_month, stage, count(*) AS orders,
       list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(90 * count(*) + 99) // 100] AS p90_seconds,
       list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_seconds
FROM durations
WHERE seconds >= 0
GROUP BY 1, 2
