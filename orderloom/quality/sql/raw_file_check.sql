WITH required AS (
    SELECT keyword, list(column_name ORDER BY column_name) AS columns
    FROM (SELECT 'customers' AS keyword, column_name FROM (DESCRIBE raw_customers)
          UNION ALL SELECT 'geolocation', column_name FROM (DESCRIBE raw_geolocation)
          UNION ALL SELECT 'order_items', column_name FROM (DESCRIBE raw_order_items)
          UNION ALL SELECT 'order_payments', column_name FROM (DESCRIBE raw_order_payments)
          UNION ALL SELECT 'order_reviews', column_name FROM (DESCRIBE raw_order_reviews)
          UNION ALL SELECT 'orders', column_name FROM (DESCRIBE raw_orders)
          UNION ALL SELECT 'products', column_name FROM (DESCRIBE raw_products)
          UNION ALL SELECT 'sellers', column_name FROM (DESCRIBE raw_sellers)
          UNION ALL SELECT 'product_category_name_translation', column_name
                    FROM (DESCRIBE raw_category_translation))
    GROUP BY keyword
), files AS (
    SELECT regexp_extract(file_path, '(.*)/', 1) AS folder,
           regexp_extract(file_path, '[^/]*$') AS name,
           regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS lines,
           coalesce([line FOR line IN lines IF line <> ''][1], '') AS first_line,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN split(first_line, ',')] AS header
    FROM raw_csv_files
), chosen AS (
    SELECT folder, keyword, columns,
           count(*) FILTER (name GLOB ('*' || keyword || '*.csv')) AS candidates,
           min(name) FILTER (name GLOB ('*' || keyword || '*.csv')) AS file_name,
           min_by(header, name) FILTER (name GLOB ('*' || keyword || '*.csv')) AS found
    FROM files, required
    GROUP BY folder, keyword, columns
)
SELECT folder, keyword, candidates, file_name,
       if(candidates = 0, NULL,
          coalesce(list_aggregate([c FOR c IN columns IF c NOT IN found], 'string_agg', ','), ''))
           AS missing_columns,
       CASE WHEN candidates = 0 THEN 'missing_file'
            WHEN missing_columns <> '' THEN 'missing_columns' ELSE 'ok' END AS status
FROM chosen
