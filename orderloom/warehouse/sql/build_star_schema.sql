SELECT table_name, row_count,
       round(CASE table_name
           WHEN 'monthly_kpis' THEN (SELECT coalesce(sum(revenue), 0) FROM kpis)
           WHEN 'top_sellers_monthly' THEN (SELECT coalesce(sum(revenue), 0) FROM seller_months)
           WHEN 'top_products_monthly' THEN (SELECT coalesce(sum(revenue), 0) FROM product_months)
       END, 2) AS revenue
FROM table_sizes
UNION ALL
SELECT 'lookup_' || entity || '_ids', count(original_id), NULL
FROM (VALUES ('ORD', 'order'), ('CUST', 'customer'), ('UCUST', 'customer_unique'),
             ('PROD', 'product'), ('SELL', 'seller'), ('REV', 'review')) entities (prefix, entity)
LEFT JOIN lookups USING (prefix)
GROUP BY entity
