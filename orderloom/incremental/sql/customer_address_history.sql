WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS n,
           n - row_number() OVER (
               PARTITION BY customer_unique_id, zip_code_prefix, state
               ORDER BY purchased_at, order_id) AS island
    FROM buyer_orders
)
SELECT customer_unique_id, row_number() OVER by_time::INT AS version, zip_code_prefix, state,
       min(purchased_at) AS valid_from, lead(min(purchased_at)) OVER by_time AS valid_to,
       count(*) AS orders
FROM islands
GROUP BY customer_unique_id, zip_code_prefix, state, island
WINDOW by_time AS (PARTITION BY customer_unique_id ORDER BY min(n))
