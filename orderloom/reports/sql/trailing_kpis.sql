SELECT purchase_year_month, revenue, orders, unique_customers, late_delivery_pct, avg_delivery_days
FROM (FROM kpis WHERE purchase_year_month <= '2018-08' ORDER BY purchase_year_month DESC LIMIT 6)
ORDER BY purchase_year_month
