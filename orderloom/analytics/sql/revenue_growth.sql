WITH sold AS (
    SELECT coalesce(category, 'unknown') AS category, date_trunc('month', purchased_at) AS start,
           round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenue
    FROM dated_items LEFT JOIN products USING (product_id)
    GROUP BY 1, 2
), months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM sold
), dense AS (
    SELECT category, start, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT category, months.start FROM sold, months)
    LEFT JOIN sold USING (category, start)
)
SELECT category, strftime(start, '%Y-%m') AS purchase_year_month, revenue,
       round(sum(revenue) OVER (PARTITION BY category, year(start) ORDER BY start), 2) AS ytd_revenue,
       100 * (revenue - lag(revenue, 1) OVER w) / nullif(lag(revenue, 1) OVER w, 0) AS mom_pct,
       100 * (revenue - lag(revenue, 12) OVER w) / nullif(lag(revenue, 12) OVER w, 0) AS yoy_pct
FROM dense
WINDOW w AS (PARTITION BY category ORDER BY start)
