WITH columns AS (
    UNPIVOT (
        SELECT 'raw_orders' AS table_name,
               coalesce(list(COLUMNS('.*(stamp|_at|date)$')), []) AS "\0"
        FROM raw_orders
        UNION ALL BY NAME
        SELECT 'raw_order_items' AS table_name, coalesce(list(COLUMNS('.*date$')), []) AS "\0"
        FROM raw_order_items
        UNION ALL BY NAME
        SELECT 'raw_order_reviews' AS table_name,
               coalesce(list(COLUMNS('.*(stamp|date)$')), []) AS "\0"
        FROM raw_order_reviews
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE texts
), cells AS (
    SELECT table_name, column_name, unnest(texts) AS text FROM columns
), typed AS (
    SELECT *, try_cast(text AS TIMESTAMP) AS moment,
           if(strftime(moment, '%Y-%m-%d %H:%M:%S') = text AND year(moment) BETWEEN 1678 AND 2261,
              moment, NULL) AS value,
           text IS NULL AS is_missing
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing,
       count(text) - count(value) AS unreadable, count(value) AS parsed,
       min(value) AS earliest, max(value) AS latest
FROM (SELECT table_name, column_name FROM columns) LEFT JOIN typed USING (table_name, column_name)
GROUP BY 1, 2
