WITH demand AS (
    SELECT zip_code_prefix, lat, lng, count(*) AS customers
    FROM customers JOIN centres USING (zip_code_prefix) GROUP BY ALL
), distances AS (
    SELECT a.zip_code_prefix, customers,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM demand a LEFT JOIN (FROM sellers JOIN centres USING (zip_code_prefix)) b ON true
)
SELECT zip_code_prefix, customers, count(*) FILTER (km <= 50) AS sellers_within_50km,
       min(km) AS nearest_seller_km
FROM distances
GROUP BY ALL
