SELECT order_id, purchase_date,
       (SELECT count(*) FROM items c WHERE c.order_id = o.order_id) AS item_rows,
       (SELECT count(*) FROM payments c WHERE c.order_id = o.order_id) AS payment_rows,
       (SELECT count(*) FROM reviews c WHERE c.order_id = o.order_id) AS review_rows
FROM orders o
WHERE purchase_year_month = '2018-08'
