WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_id FROM items),
links AS (
    SELECT a.product_id, b.product_id AS partner
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM baskets WHERE product_id IS NOT NULL
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_id) WHERE origin < partner
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS links
FROM reached
GROUP BY product_id
