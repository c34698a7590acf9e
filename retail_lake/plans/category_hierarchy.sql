-- Category path levels with their parents, per ingest day.
WITH rows AS (
    SELECT CAST(TRY_STRPTIME(NULLIF(regexp_extract(source_path, '(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)', 1), ''),
                             '%Y-%m-%d') AS DATE) AS dt,
           sku, categoryPath
    FROM product_feed
),
levels AS (
    SELECT dt, sku, categoryPath, generate_subscripts(categoryPath, 1) AS i FROM rows
)
SELECT DISTINCT dt, sku, CAST(i - 1 AS INTEGER) AS level, categoryPath[i].name AS category,
       CASE WHEN i > 1 THEN categoryPath[i - 1].name END AS parent
FROM levels
