WITH sold AS (
    SELECT product_id, round_even(sum(amount)::DOUBLE * 100, 0)::BIGINT AS cents
    FROM items WHERE product_id IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(cents) OVER best_first AS so_far,
           sum(cents) OVER () AS total
    FROM sold
    WHERE cents > 0
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, position, 100 * so_far / total AS cumulative_pct,
       CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
