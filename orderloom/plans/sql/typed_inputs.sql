-- The typed inputs, and the joins between them that several statements use.
WITH order_rows AS (
    SELECT update_id, changed_at, received_at, order_id, customer_id, order_status,
           CASE WHEN COLUMNS('^order_.*(stamp|_at|date)$') BETWEEN '1678' AND '2262'
                 AND COLUMNS('^order_.*(stamp|_at|date)$')
                     SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
                THEN try_cast(COLUMNS('^order_.*(stamp|_at|date)$') AS TIMESTAMP) END AS "\0"
    FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
), timed_order_rows AS (
    SELECT *,
           order_purchase_timestamp AS purchased_at,
           order_delivered_carrier_date AS handed_over_at,
           order_delivered_customer_date AS delivered_at,
           order_estimated_delivery_date AS estimated_at,
           purchased_at::DATE AS purchase_date,
           strftime(purchased_at, '%Y-%m') AS purchase_year_month,
           floor((epoch(delivered_at) - epoch(purchased_at)) / 86400) AS delivery_days,
           floor((epoch(delivered_at) - epoch(estimated_at)) / 86400) AS late_delivery_days,
           coalesce(late_delivery_days > 0, false)::INT AS is_late_delivery
    FROM order_rows
), orders AS (
    FROM timed_order_rows WHERE update_id IS NULL
), current_orders AS (
    FROM timed_order_rows
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), item_rows AS (
    SELECT order_id, product_id, seller_id,
           CASE WHEN shipping_limit_date BETWEEN '1678' AND '2262'
                 AND shipping_limit_date SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
                THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
           CASE WHEN COLUMNS('order_item_id|price|freight_value') SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND isfinite(try_cast(COLUMNS('order_item_id|price|freight_value') AS DOUBLE))
                THEN try_cast(COLUMNS('order_item_id|price|freight_value') AS DOUBLE) END AS "\0"
    FROM raw_order_items
), items AS (
    SELECT * REPLACE (try_cast(if(order_item_id % 1 = 0, order_item_id, NULL) AS INT) AS order_item_id),
           (price + freight_value)::DECIMAL(18, 6) AS amount
    FROM item_rows
), payment_rows AS (
    SELECT order_id, payment_type,
           CASE WHEN COLUMNS('payment_[siv].*') SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND isfinite(try_cast(COLUMNS('payment_[siv].*') AS DOUBLE))
                THEN try_cast(COLUMNS('payment_[siv].*') AS DOUBLE) END AS "\0"
    FROM raw_order_payments
), payments AS (
    SELECT order_id, payment_type, payment_value, payment_value::DECIMAL(18, 6) AS amount,
           CASE WHEN COLUMNS('payment_[si].*') % 1 = 0
                THEN try_cast(COLUMNS('payment_[si].*') AS INT) END AS "\0"
    FROM payment_rows
), reviews AS (
    SELECT review_id, order_id,
           CASE WHEN review_score SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND try_cast(review_score AS DOUBLE) % 1 = 0
                THEN try_cast(try_cast(review_score AS DOUBLE) AS INT) END AS review_score,
           review_comment_title, review_comment_message,
           CASE WHEN COLUMNS('.*(stamp|date)$') BETWEEN '1678' AND '2262'
                 AND COLUMNS('.*(stamp|date)$') SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
                THEN try_cast(COLUMNS('.*(stamp|date)$') AS TIMESTAMP) END AS "\0"
    FROM raw_order_reviews
), zips AS (
    SELECT written, try_cast(try_cast(written AS DOUBLE) AS INT) AS zip_code_prefix
    FROM (SELECT customer_zip_code_prefix AS written FROM raw_customers
          UNION SELECT seller_zip_code_prefix FROM raw_sellers
          UNION SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    WHERE written SIMILAR TO ' *[-+.eE\d]*[.\d] *' AND try_cast(written AS DOUBLE) % 1 = 0
), customers AS (
    SELECT customer_id, customer_unique_id, zip_code_prefix,
           customer_city AS city, customer_state AS state
    FROM raw_customers LEFT JOIN zips ON written = customer_zip_code_prefix
), sellers AS (
    SELECT seller_id, zip_code_prefix, seller_city AS city, seller_state AS state
    FROM raw_sellers LEFT JOIN zips ON written = seller_zip_code_prefix
), geolocation AS (
    SELECT zip_code_prefix, geolocation_city AS city, geolocation_state AS state,
           CASE WHEN COLUMNS('geolocation_(l..)') SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND isfinite(try_cast(COLUMNS('geolocation_(l..)') AS DOUBLE))
                THEN try_cast(COLUMNS('geolocation_(l..)') AS DOUBLE) END AS "\1"
    FROM raw_geolocation LEFT JOIN zips ON written = geolocation_zip_code_prefix
), products AS (
    SELECT product_id, product_category_name, product_category_name_english AS translated,
           coalesce(product_category_name_english, 'unknown') AS category,
           CASE WHEN COLUMNS('.*_(lenght|qty|g|cm)$') SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND isfinite(try_cast(COLUMNS('.*_(lenght|qty|g|cm)$') AS DOUBLE))
                THEN try_cast(COLUMNS('.*_(lenght|qty|g|cm)$') AS DOUBLE) END AS "\0"
    FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
), lookups AS (
    SELECT prefix, original_id,
           printf('%s-%06d', prefix, row_number() OVER (PARTITION BY prefix ORDER BY original_id))
               AS display_id
    FROM (SELECT 'ORD' AS prefix, order_id AS original_id FROM raw_orders
          UNION SELECT 'ORD', order_id FROM raw_order_items
          UNION SELECT 'ORD', order_id FROM raw_order_payments
          UNION SELECT 'ORD', order_id FROM raw_order_reviews
          UNION SELECT 'PROD', product_id FROM raw_products
          UNION SELECT 'PROD', product_id FROM raw_order_items
          UNION SELECT 'SELL', seller_id FROM raw_sellers
          UNION SELECT 'SELL', seller_id FROM raw_order_items
          UNION SELECT 'CUST', customer_id FROM raw_customers
          UNION SELECT 'UCUST', customer_unique_id FROM raw_customers
          UNION SELECT 'REV', review_id FROM raw_order_reviews)
    WHERE original_id IS NOT NULL
), order_ids (order_id, order_display_id) AS (
    SELECT original_id, display_id FROM lookups WHERE prefix = 'ORD'
), customer_ids (customer_id, customer_display_id) AS (
    SELECT original_id, display_id FROM lookups WHERE prefix = 'CUST'
), product_ids (product_id, product_display_id) AS (
    SELECT original_id, display_id FROM lookups WHERE prefix = 'PROD'
), seller_ids (seller_id, seller_display_id) AS (
    SELECT original_id, display_id FROM lookups WHERE prefix = 'SELL'
), order_payments AS (
    SELECT order_id, sum(amount) AS amount FROM payments GROUP BY ALL
), wide_orders AS (
    SELECT orders.*, customer_unique_id, zip_code_prefix, state, coalesce(amount, 0) AS paid
    FROM orders LEFT JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
), buyer_orders AS (
    FROM wide_orders WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
), dated_items AS (
    FROM items JOIN wide_orders USING (order_id) WHERE purchased_at IS NOT NULL
), kpis AS (
    SELECT purchase_year_month,
           round_even(sum(paid)::DOUBLE * 100, 0) / 100 AS revenue,
           count(*) AS orders,
           count(DISTINCT customer_unique_id) AS unique_customers,
           sum(is_late_delivery)::BIGINT AS late_deliveries,
           count(delivered_at) AS delivered_orders,
           round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
           round_even(late_deliveries / greatest(delivered_orders, 1) * 100 * 100, 0) / 100
               AS late_delivery_pct
    FROM wide_orders WHERE purchased_at IS NOT NULL GROUP BY purchase_year_month
), seller_months AS (
    SELECT purchase_year_month, seller_id,
           round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
           count(DISTINCT order_id) AS orders, count(order_item_id) AS units_sold,
           row_number() OVER (PARTITION BY purchase_year_month ORDER BY revenue DESC, seller_id)::INT
               AS position
    FROM dated_items WHERE seller_id IS NOT NULL GROUP BY purchase_year_month, seller_id
), product_months AS (
    SELECT purchase_year_month, product_id, category,
           round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
           count(DISTINCT order_id) AS orders, count(order_item_id) AS units_sold,
           row_number() OVER (PARTITION BY purchase_year_month ORDER BY revenue DESC, product_id)::INT
               AS position
    FROM dated_items JOIN products USING (product_id)
    GROUP BY purchase_year_month, product_id, category
), calendar AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT unnest([purchased_at, order_approved_at, handed_over_at, delivered_at, estimated_at])
                     AS moment FROM orders
          UNION ALL SELECT shipping_limit_date FROM items
          UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM reviews)
), points AS (
    FROM geolocation WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
), centres AS (
    SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng FROM points GROUP BY ALL
), child_outcomes AS (
    SELECT table_name, order_id, product_id, seller_id, amount,
           CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders)
                THEN 'unknown_order'
                WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
                WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers)
                THEN 'unknown_seller'
                ELSE 'loaded' END AS outcome
    FROM (SELECT 'fact_order_items' AS table_name, * FROM items
          UNION ALL BY NAME SELECT 'fact_payments' AS table_name, * FROM payments
          UNION ALL BY NAME SELECT 'fact_reviews' AS table_name, * FROM reviews)
), table_sizes (load_order, table_name, row_count) AS (
    SELECT 1, 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 2, 'dim_product', count(*) FROM products
    UNION ALL SELECT 3, 'dim_seller', count(*) FROM sellers
    UNION ALL SELECT 4, 'dim_geolocation', count(DISTINCT (zip_code_prefix, city, state))
              FROM geolocation WHERE COLUMNS('zip_code_prefix|city|state') IS NOT NULL
    UNION ALL SELECT 5, 'dim_date', count(*) FROM calendar
    UNION ALL SELECT 6, 'fact_orders', count(*) FROM orders
    UNION ALL SELECT 7, 'fact_order_items', count(*) FROM items
    UNION ALL SELECT 8, 'fact_payments', count(*) FROM payments
    UNION ALL SELECT 9, 'fact_reviews', count(*) FROM reviews
    UNION ALL SELECT 10, 'monthly_kpis', count(*) FROM kpis
    UNION ALL SELECT 11, 'top_sellers_monthly', count(*) FROM seller_months
    UNION ALL SELECT 12, 'top_products_monthly', count(*) FROM product_months
)
