SELECT purchase_year_month, seller_display_id, revenue, orders, units_sold
FROM seller_months JOIN seller_ids USING (seller_id)
WHERE purchase_year_month = '2018-08' AND position <= 10
ORDER BY position
