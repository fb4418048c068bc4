WITH parts AS (
    SELECT purchase_year_month, order_id, seller_id, paid, sum(amount) AS part,
           sum(sum(amount)) OVER (PARTITION BY order_id) AS whole
    FROM dated_items
    GROUP BY 1, 2, 3, 4
    HAVING sum(amount) > 0
)
SELECT purchase_year_month, seller_id, count(*) AS orders,
       count(*) FILTER (paid < whole) AS underpaid_orders,
       round_even(sum(part)::DOUBLE * 100, 0) / 100 AS billed,
       sum(paid::DOUBLE * part::DOUBLE / whole::DOUBLE) AS paid
FROM parts
GROUP BY 1, 2
