WITH numbered AS (SELECT *, row_number() OVER (ORDER BY purchase_year_month) AS n FROM kpis)
SELECT report.purchase_year_month AS report_month, 'trend' AS section,
       (shown.n - greatest(report.n - 6, 0))::INT AS position,
       shown.purchase_year_month AS label, shown.revenue, shown.orders
FROM numbered report JOIN numbered shown ON shown.n BETWEEN report.n - 5 AND report.n
UNION ALL
SELECT purchase_year_month, 'top_sellers', position, seller_id, revenue, orders
FROM seller_months WHERE position <= 10
UNION ALL
SELECT purchase_year_month, 'top_products', position, product_id, revenue, orders
FROM product_months WHERE position <= 10
