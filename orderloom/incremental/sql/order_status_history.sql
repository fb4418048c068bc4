WITH effective AS (
    FROM raw_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at)
            - row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at) AS island
    FROM effective
)
SELECT order_id, row_number() OVER by_time::INT AS version, order_status,
       min(changed_at) AS valid_from, lead(min(changed_at)) OVER by_time AS valid_to,
       count(*) AS updates
FROM islands
GROUP BY order_id, order_status, island
WINDOW by_time AS (PARTITION BY order_id ORDER BY min(changed_at))
