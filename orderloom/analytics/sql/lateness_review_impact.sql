SELECT CASE WHEN delivered_at IS NULL THEN 'undelivered'
            WHEN estimated_at IS NULL THEN 'no_estimate'
            WHEN late_delivery_days >= 8 THEN 'late_8_plus'
            WHEN late_delivery_days >= 4 THEN 'late_4_7'
            WHEN late_delivery_days >= 1 THEN 'late_1_3'
            ELSE 'on_time' END AS band,
       count(*) AS reviews, count(DISTINCT order_id) AS orders, avg(review_score) AS avg_score,
       100 * avg((review_score <= 2)::INT) AS low_score_pct
FROM reviews JOIN orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY 1
