WITH plans AS (
    SELECT purchase_year_month, purchase_date, payment_value,
           if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n
    FROM payments JOIN orders USING (order_id)
    WHERE purchased_at IS NOT NULL AND payment_value IS NOT NULL
)
SELECT purchase_year_month, strftime(purchase_date + to_months(delay::INT), '%Y-%m') AS due_year_month,
       count(*) AS installments, sum(payment_value / n) AS amount_due
FROM (SELECT *, unnest(range(n)) AS delay FROM plans)
GROUP BY 1, 2
