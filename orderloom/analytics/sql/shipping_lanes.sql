WITH shipments AS (
    SELECT order_id, seller_id, sum(freight_value::DECIMAL(18, 6)) AS freight FROM items GROUP BY ALL
), routed AS (
    SELECT coalesce(s.state, 'unknown') AS seller_state, coalesce(c.state, 'unknown') AS customer_state,
           freight, is_late_delivery,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM shipments
    JOIN orders USING (order_id)
    JOIN customers c USING (customer_id)
    JOIN sellers s USING (seller_id)
    LEFT JOIN centres a ON a.zip_code_prefix = s.zip_code_prefix
    LEFT JOIN centres b ON b.zip_code_prefix = c.zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS shipments, count(km) AS located, avg(km) AS avg_km,
       round_even(coalesce(sum(freight), 0)::DOUBLE * 100, 0) / 100 AS freight,
       sum(is_late_delivery)::BIGINT AS late_shipments
FROM routed
GROUP BY 1, 2
