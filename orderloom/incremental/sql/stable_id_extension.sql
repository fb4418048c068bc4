WITH ids AS (SELECT order_id, bool_and(update_id IS NOT NULL) AS is_new FROM order_rows GROUP BY 1)
SELECT order_id AS original_id,
       printf('ORD-%06d', row_number() OVER (ORDER BY is_new, order_id)) AS display_id, is_new
FROM ids
