-- Versions of the product dimension that differ with and without the late product files.
WITH {{curated}},
files AS (
    SELECT *, TRY_STRPTIME(NULLIF(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1),
                                                 'products_(?:.*?[^0-9])?([0-9]{8})(?:[^0-9]|$)', 1), ''), '%Y%m%d') AS stamp
    FROM (SELECT row_number() OVER () AS n, source_path FROM product_feed)
),
rows AS (
    SELECT c.*, COALESCE(CAST(f.stamp AS DATE) > c.dt, FALSE) AS late
    FROM (SELECT row_number() OVER () AS n, * FROM curated) c JOIN files f ON f.n = c.n
),
sides AS (SELECT 'removed' AS side, * FROM rows WHERE NOT late UNION ALL SELECT 'added', * FROM rows),
day_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY side, sku, dt ORDER BY name NULLS LAST, regular_price NULLS LAST,
                                                sale_price NULLS LAST, category NULLS LAST) AS rn
                   FROM sides WHERE sku IS NOT NULL AND dt IS NOT NULL) WHERE rn = 1
),
starts AS (
    SELECT * FROM (SELECT *, lag(struct_pack(a := name, b := category, c := regular_price, d := sale_price)) OVER (
                              PARTITION BY side, sku ORDER BY dt) AS before, lag(dt) OVER (PARTITION BY side, sku ORDER BY dt) AS prev
                   FROM day_rows)
    WHERE prev IS NULL OR struct_pack(a := name, b := category, c := regular_price, d := sale_price) IS DISTINCT FROM before
),
versions AS (
    SELECT side, sku, dt AS valid_from, lead(dt) OVER (PARTITION BY side, sku ORDER BY dt) AS valid_to, name, category,
           regular_price, sale_price, lead(dt) OVER (PARTITION BY side, sku ORDER BY dt) IS NULL AS is_current
    FROM starts
)
SELECT ANY_VALUE(side) AS change, sku, valid_from, valid_to, name, category, regular_price, sale_price, is_current
FROM versions GROUP BY sku, valid_from, valid_to, name, category, regular_price, sale_price, is_current HAVING COUNT(*) = 1
