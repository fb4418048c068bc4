WITH ranked AS (
    SELECT *, (purchase_year_month || '-01')::DATE AS start,
           rank() OVER (PARTITION BY purchase_year_month ORDER BY revenue DESC) AS revenue_rank,
           round(sum(revenue) OVER (PARTITION BY purchase_year_month), 2) AS market
    FROM seller_months
)
SELECT now.purchase_year_month, now.seller_id, now.revenue, now.revenue_rank,
       earlier.revenue_rank AS previous_rank, 100 * now.revenue / nullif(now.market, 0) AS share_pct
FROM ranked now
LEFT JOIN ranked earlier
       ON earlier.seller_id = now.seller_id AND earlier.start + INTERVAL 1 MONTH = now.start
