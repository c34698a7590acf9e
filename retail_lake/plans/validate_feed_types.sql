-- JSON kinds of raw product fields per feed run.
WITH bodies AS (
    SELECT concat_ws('/', feed_id, run_date, attempt) AS batch_id,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY' THEN body END AS body
    FROM feed_pages
),
items AS (
    SELECT batch_id, json_extract(body, '$.products[' || i || ']') AS p
    FROM bodies, range(CAST(json_array_length(body, '$.products') AS BIGINT)) AS t(i)
),
fields AS (
    SELECT batch_id, json_type(p) = 'OBJECT' AS is_object, f AS field, json_type(p, '$.' || f) AS kind,
           json_extract_string(p, '$.' || f) AS text
    FROM items, (VALUES ('sku'), ('regularPrice'), ('salePrice'), ('name'), ('categoryPath')) AS v(f)
),
checked AS (
    SELECT batch_id, field, NOT is_object OR kind IS NULL OR kind = 'NULL' OR CASE
        WHEN field = 'name' THEN kind NOT IN ('ARRAY', 'OBJECT')
        WHEN field = 'categoryPath' THEN kind = 'ARRAY'
        WHEN kind IN ('ARRAY', 'OBJECT', 'BOOLEAN') OR NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN FALSE
        WHEN field = 'sku' THEN COALESCE(TRY_CAST(text AS DOUBLE) = floor(TRY_CAST(text AS DOUBLE)) AND TRY_CAST(text AS BIGINT) IS NOT NULL, FALSE)
        ELSE TRUE END AS ok, is_object
    FROM fields
),
counts AS (
    SELECT batch_id, field, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ok) AS failed, COUNT(*) FILTER (WHERE NOT is_object) AS others
    FROM checked GROUP BY ALL
),
rules AS (SELECT * FROM (VALUES ('product_type', 'sku'), ('sku_type', 'sku'), ('regular_price_type', 'regularPrice'),
    ('sale_price_type', 'salePrice'), ('name_type', 'name'), ('category_path_type', 'categoryPath')) AS r(rule, field))
SELECT 'bronze_products' AS suite, b.batch_id, r.rule, COALESCE(c.rows, 0) AS rows,
       COALESCE(CASE WHEN r.rule = 'product_type' THEN c.others ELSE c.failed END, 0) AS failed,
       COALESCE(CASE WHEN r.rule = 'product_type' THEN c.others ELSE c.failed END, 0) = 0 AS success
FROM (SELECT DISTINCT batch_id FROM bodies) b CROSS JOIN rules r LEFT JOIN counts c ON c.batch_id = b.batch_id AND c.field = r.field
