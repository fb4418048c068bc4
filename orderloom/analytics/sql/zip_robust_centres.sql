WITH RECURSIVE passes (pass, zip_code_prefix, lat, lng) AS (
    SELECT 0, zip_code_prefix, lat, lng FROM points
    UNION ALL
    SELECT pass + 1, zip_code_prefix, lat, lng
    FROM (
        SELECT *, distance > greatest(
                      0.1, 2.5 * sqrt(avg(distance ^ 2) OVER (PARTITION BY zip_code_prefix))) AS strays
        FROM (
            SELECT *, sqrt((lat - avg(lat) OVER zip) ^ 2 + (lng - avg(lng) OVER zip) ^ 2) AS distance
            FROM passes
            WINDOW zip AS (PARTITION BY zip_code_prefix)
        )
    )
    QUALIFY NOT strays AND bool_or(strays) OVER (PARTITION BY zip_code_prefix)
)
SELECT zip_code_prefix, max(count(*)) OVER zip AS points, count(*) AS kept_points,
       avg(lat) AS lat, avg(lng) AS lng
FROM passes
GROUP BY zip_code_prefix, pass
WINDOW zip AS (PARTITION BY zip_code_prefix)
QUALIFY pass = max(pass) OVER zip
