SELECT purchase_year_month, seller_display_id, revenue, orders, units_sold
FROM seller_months JOIN seller_ids USING (seller_id)
