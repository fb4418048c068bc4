SELECT order_id, purchase_year_month, customer_unique_id,
       round_even(paid::DOUBLE * 100, 0) / 100 AS total_revenue,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS item_revenue,
       count(order_item_id) AS units_sold, count(DISTINCT seller_id) AS sellers,
       (SELECT review_score FROM reviews r
        WHERE r.order_id = o.order_id AND review_score BETWEEN 1 AND 5
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_score LIMIT 1) AS review_score
FROM wide_orders o LEFT JOIN items USING (order_id)
GROUP BY o.order_id, purchase_year_month, customer_unique_id, paid
