SELECT purchase_year_month, position, seller_id, revenue, units_sold
FROM seller_months
WHERE position <= 10
