-- Distinct landed records per ingest day with their copy counts.
SELECT CAST(TRY_STRPTIME(NULLIF(regexp_extract(source_path, '(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)', 1), ''),
                         '%Y-%m-%d') AS DATE) AS dt,
       sku, name, regularPrice, salePrice, categoryPath, COUNT(*) AS copies
FROM product_feed
GROUP BY ALL
