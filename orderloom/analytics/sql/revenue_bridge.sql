WITH sold AS (
    SELECT product_id, date_trunc('month', purchased_at) AS start, count(*) AS units,
           sum(amount)::DOUBLE AS amount
    FROM dated_items
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT strftime(start, '%Y-%m') AS purchase_year_month,
       round(coalesce(sum(a.amount), 0), 2) AS previous_revenue,
       coalesce(sum(b.amount) FILTER (a.units IS NULL), 0) AS new_products,
       coalesce(-sum(a.amount) FILTER (b.units IS NULL), 0) AS lost_products,
       coalesce(sum((b.units - a.units) * a.amount / a.units), 0) AS volume_effect,
       coalesce(sum((b.amount / b.units - a.amount / a.units) * b.units), 0) AS price_effect,
       round(coalesce(sum(b.amount), 0), 2) AS revenue
FROM (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM sold) a
FULL JOIN sold b USING (product_id, start)
WHERE start <= (SELECT max(start) FROM sold)
GROUP BY 1
