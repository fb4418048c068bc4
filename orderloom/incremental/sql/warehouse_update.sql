WITH children AS (
    SELECT table_name, order_id, product_id, seller_id, amount, purchase_year_month,
           (order_id IS NULL OR is_late_delivery IS NOT NULL)
               AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
               AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM sellers)) AS is_stored
    FROM child_outcomes LEFT JOIN current_orders USING (order_id)
), stored (table_name, month, amount) AS (
    SELECT 'fact_orders', purchase_year_month, NULL FROM current_orders
    UNION ALL
    SELECT table_name, purchase_year_month, amount FROM children WHERE is_stored
    UNION ALL
    SELECT 'monthly_kpis', purchase_year_month, sum(amount)
    FROM current_orders LEFT JOIN order_payments USING (order_id)
    WHERE purchased_at IS NOT NULL GROUP BY purchase_year_month
    UNION ALL
    SELECT 'top_sellers_monthly', purchase_year_month, round_even(sum(amount)::DOUBLE * 100, 0) / 100
    FROM children WHERE purchase_year_month IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY purchase_year_month, seller_id
    UNION ALL
    SELECT 'top_products_monthly', purchase_year_month, round_even(sum(amount)::DOUBLE * 100, 0) / 100
    FROM children SEMI JOIN products USING (product_id) WHERE purchase_year_month IS NOT NULL
    GROUP BY purchase_year_month, product_id
)
SELECT table_name, coalesce(month, 'unknown') AS purchase_year_month, count(*) AS row_count,
       CASE WHEN table_name NOT IN ('fact_orders', 'fact_reviews')
            THEN round_even(coalesce(sum(amount::DECIMAL(18, 6)), 0)::DOUBLE * 100, 0) / 100
       END AS revenue
FROM stored
GROUP BY table_name, month
