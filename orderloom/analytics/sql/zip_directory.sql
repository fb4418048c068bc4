WITH cleaned AS (
    SELECT zip_code_prefix, city AS written, upper(state) AS upper_state,
           nullif(trim(regexp_replace(lower(strip_accents(city)), '[[:space:]]+', ' ', 'g'), ' '), '')
               AS plain_city
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL
), counted AS (
    SELECT *, count(plain_city) OVER (PARTITION BY zip_code_prefix, plain_city) AS city_rows,
           count(upper_state) OVER (PARTITION BY zip_code_prefix, upper_state) AS state_rows
    FROM cleaned
)
SELECT zip_code_prefix, first(plain_city ORDER BY city_rows DESC, plain_city) AS city,
       first(upper_state ORDER BY state_rows DESC, upper_state) AS state,
       count(*) AS points, count(DISTINCT written) AS spellings
FROM counted
GROUP BY 1
