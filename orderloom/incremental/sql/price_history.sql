WITH sales AS (
    SELECT product_id, seller_id, purchased_at, order_id, min(price) AS price
    FROM dated_items
    WHERE price > 0 AND product_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY product_id, seller_id ORDER BY purchased_at, order_id) AS n,
           n - row_number() OVER (
               PARTITION BY product_id, seller_id, price ORDER BY purchased_at, order_id) AS island
    FROM sales
)
SELECT product_id, seller_id, row_number() OVER by_time::INT AS version, price,
       min(purchased_at) AS valid_from, lead(min(purchased_at)) OVER by_time AS valid_to,
       count(*) AS orders
FROM islands
GROUP BY product_id, seller_id, price, island
WINDOW by_time AS (PARTITION BY product_id, seller_id ORDER BY min(n))
