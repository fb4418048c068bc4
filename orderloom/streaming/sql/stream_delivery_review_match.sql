SELECT o.order_id, delivered_at, review_id, review_score, review_answer_timestamp AS answered_at
FROM orders o
LEFT JOIN reviews r
       ON r.order_id = o.order_id
      AND review_answer_timestamp BETWEEN delivered_at AND delivered_at + INTERVAL 14 DAY
WHERE delivered_at IS NOT NULL
