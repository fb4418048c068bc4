WITH recent AS (FROM kpis ORDER BY purchase_year_month DESC LIMIT 6)
SELECT 'trend' AS section, row_number() OVER (ORDER BY purchase_year_month)::INT AS position,
       purchase_year_month, NULL::VARCHAR AS display_id, revenue, orders, late_delivery_pct
FROM recent
UNION ALL
SELECT 'top_sellers', position, purchase_year_month, seller_display_id, revenue, orders, NULL
FROM seller_months JOIN seller_ids USING (seller_id)
WHERE position <= 10 AND purchase_year_month = (SELECT max(purchase_year_month) FROM recent)
UNION ALL
SELECT 'top_products', position, purchase_year_month, product_display_id, revenue, orders, NULL
FROM product_months JOIN product_ids USING (product_id)
WHERE position <= 10 AND purchase_year_month = (SELECT max(purchase_year_month) FROM recent)
