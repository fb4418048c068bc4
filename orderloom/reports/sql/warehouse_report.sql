WITH recent AS (
    FROM kpis WHERE purchase_year_month <= '2018-08' ORDER BY purchase_year_month DESC LIMIT 6
)
SELECT 'trend' AS section, row_number() OVER (ORDER BY purchase_year_month)::INT AS position,
       purchase_year_month, NULL::VARCHAR AS display_id,
       NULL::VARCHAR AS product_category_name_english, revenue, orders, NULL::BIGINT AS units_sold,
       unique_customers, late_delivery_pct, avg_delivery_days
FROM recent
UNION ALL
SELECT 'top_sellers', position, purchase_year_month, seller_display_id, NULL, revenue, orders,
       units_sold, NULL, NULL, NULL
FROM seller_months JOIN seller_ids USING (seller_id)
WHERE position <= 10 AND purchase_year_month = '2018-08'
UNION ALL
SELECT 'top_products', position, purchase_year_month, product_display_id, category, revenue, orders,
       units_sold, NULL, NULL, NULL
FROM product_months JOIN product_ids USING (product_id)
WHERE position <= 10 AND purchase_year_month = '2018-08'
