SELECT seller_id, state, round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
       count(DISTINCT order_id) AS orders, count(order_item_id) AS units_sold
FROM items LEFT JOIN sellers USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY 1, 2
