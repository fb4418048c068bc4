WITH sold AS (
    SELECT purchase_year_month AS m, coalesce(state, 'unknown') AS s,
           coalesce(category, 'unknown') AS c, order_id, customer_unique_id, amount
    FROM dated_items LEFT JOIN products USING (product_id)
)
SELECT grouping(m, s, c)::INT AS level, coalesce(m, 'ALL') AS purchase_year_month,
       coalesce(s, 'ALL') AS state, coalesce(c, 'ALL') AS category,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue,
       count(*) AS item_rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS unique_customers
FROM sold
GROUP BY CUBE (m, s, c)
HAVING count(*) > 0
