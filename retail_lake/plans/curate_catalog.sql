-- Curated product rows: one per landed record, nothing dropped.
SELECT
    sku,
    name,
    CAST(NULL AS VARCHAR) AS brand,
    regularPrice AS regular_price,
    salePrice AS sale_price,
    salePrice < regularPrice AS on_sale,
    categoryPath[2].name AS category,
    CAST(NULL AS DOUBLE) AS review_average,
    CAST(NULL AS BOOLEAN) AS online_availability,
    CASE WHEN regularPrice > 0 THEN (regularPrice - salePrice) / regularPrice * 100
         ELSE CAST(0 AS DOUBLE) END AS discount_pct,
    TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingested_at,
    CAST(TRY_STRPTIME(NULLIF(regexp_extract(source_path, '(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)', 1), ''),
                      '%Y-%m-%d') AS DATE) AS dt
FROM product_feed
