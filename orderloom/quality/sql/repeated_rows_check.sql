WITH copies (table_name, order_id, first_amount, second_amount) AS (
    SELECT 'raw_order_items', order_id, price, freight_value
    FROM (FROM raw_order_items EXCEPT ALL SELECT DISTINCT * FROM raw_order_items)
    UNION ALL
    SELECT 'raw_order_payments', order_id, payment_value, '0'
    FROM (FROM raw_order_payments EXCEPT ALL SELECT DISTINCT * FROM raw_order_payments)
    UNION ALL
    SELECT 'raw_order_reviews', order_id, '0', '0'
    FROM (FROM raw_order_reviews EXCEPT ALL SELECT DISTINCT * FROM raw_order_reviews)
), typed AS (
    SELECT table_name, order_id,
           CASE WHEN COLUMNS('.*_amount') SIMILAR TO ' *[-+.eE\d]*[.\d] *'
                 AND isfinite(try_cast(COLUMNS('.*_amount') AS DOUBLE))
                THEN try_cast(COLUMNS('.*_amount') AS DOUBLE) END AS "\0"
    FROM copies
), surplus AS (
    SELECT *, (first_amount + second_amount)::DECIMAL(18, 6) AS amount FROM typed
)
SELECT table_name, order_id, count(*) AS surplus_rows,
       round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS surplus_amount
FROM surplus
GROUP BY 1, 2
