SELECT category, round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
       count(DISTINCT order_id) AS orders, count(order_item_id) AS units_sold,
       count(DISTINCT product_id) AS products
FROM items JOIN products USING (product_id)
GROUP BY 1
