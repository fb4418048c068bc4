SELECT customer_display_id, display_id AS customer_unique_display_id, zip_code_prefix, city, state,
       customer_id AS original_customer_id, customer_unique_id AS original_customer_unique_id
FROM customers
JOIN customer_ids USING (customer_id)
LEFT JOIN lookups ON prefix = 'UCUST' AND original_id = customer_unique_id
