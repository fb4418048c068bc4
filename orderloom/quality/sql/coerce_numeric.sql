WITH columns AS (
    UNPIVOT (
        SELECT 'raw_customers' AS table_name, coalesce(list(COLUMNS('.*zip.*')), []) AS "\0"
        FROM raw_customers
        UNION ALL BY NAME
        SELECT 'raw_sellers' AS table_name, coalesce(list(COLUMNS('.*zip.*')), []) AS "\0"
        FROM raw_sellers
        UNION ALL BY NAME
        SELECT 'raw_geolocation' AS table_name, coalesce(list(COLUMNS('.*_[zl].*')), []) AS "\0"
        FROM raw_geolocation
        UNION ALL BY NAME
        SELECT 'raw_order_items' AS table_name,
               coalesce(list(COLUMNS('order_item_id|price|freight_value')), []) AS "\0"
        FROM raw_order_items
        UNION ALL BY NAME
        SELECT 'raw_order_payments' AS table_name,
               coalesce(list(COLUMNS('payment_[siv].*')), []) AS "\0"
        FROM raw_order_payments
        UNION ALL BY NAME
        SELECT 'raw_order_reviews' AS table_name, coalesce(list(review_score), []) AS review_score
        FROM raw_order_reviews
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name,
               coalesce(list(COLUMNS('.*_(lenght|qty|g|cm)$')), []) AS "\0"
        FROM raw_products
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE texts
), cells AS (
    SELECT table_name, column_name, unnest(texts) AS text FROM columns
), typed AS (
    SELECT *, try_cast(text AS DOUBLE) AS number,
           CASE WHEN text SIMILAR TO ' *[-+.eE\d]*[.\d] *' AND isfinite(number)
                 AND (NOT column_name SIMILAR TO '.*(prefix|_id|sequential|installments|score)'
                      OR number = try_cast(number AS INT))
                THEN number END AS value,
           text IS NULL AS is_missing
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing,
       count(text) - count(value) AS unreadable, count(value) AS parsed,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT table_name, column_name FROM columns) LEFT JOIN typed USING (table_name, column_name)
GROUP BY 1, 2
