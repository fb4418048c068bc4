SELECT purchase_year_month, product_display_id, category AS product_category_name_english,
       revenue, orders, units_sold
FROM product_months JOIN product_ids USING (product_id)
WHERE purchase_year_month = '2018-08' AND position <= 10
ORDER BY position
