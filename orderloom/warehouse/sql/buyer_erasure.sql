WITH comments AS (
    SELECT order_id, count(*) AS comments FROM reviews
    WHERE review_comment_title <> '' OR review_comment_message <> ''
    GROUP BY order_id
), activity AS (
    SELECT customer_id, max(purchased_at) AS latest, count(*) AS orders, sum(comments) AS comments
    FROM orders LEFT JOIN comments USING (order_id)
    GROUP BY customer_id
), judged AS (
    SELECT *, coalesce(max(latest) OVER buyer < TIMESTAMP '2017-09-01', false) AS erased
    FROM customers JOIN customer_ids USING (customer_id) LEFT JOIN activity USING (customer_id)
    WINDOW buyer AS (PARTITION BY customer_unique_id, if(customer_unique_id IS NULL, customer_id, ''))
)
SELECT customer_display_id, erased,
       if(erased, NULL, customer_id) AS original_customer_id,
       if(erased, NULL, customer_unique_id) AS original_customer_unique_id,
       if(erased, NULL, zip_code_prefix) AS zip_code_prefix,
       if(erased, NULL, city) AS city,
       state, coalesce(orders, 0) AS orders,
       if(erased, 0, coalesce(comments, 0))::BIGINT AS comments
FROM judged
