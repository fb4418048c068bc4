SELECT zip_code_prefix, city, state, avg(lat) AS avg_lat, avg(lng) AS avg_lng
FROM geolocation
WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
