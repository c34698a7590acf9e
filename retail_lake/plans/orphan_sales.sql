-- Per day, sale lines with a missing or unknown SKU.
WITH known AS (SELECT DISTINCT sku FROM product_feed WHERE sku IS NOT NULL),
t AS (
    SELECT s.*, s.sku IS NULL AS null_sku, s.sku IS NOT NULL AND k.sku IS NULL AS unknown
    FROM store_transactions s LEFT JOIN known k ON s.sku = k.sku
)
SELECT dt, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE null_sku) AS null_sku_rows,
       COUNT(*) FILTER (WHERE unknown) AS unknown_sku_rows,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE null_sku OR unknown), 0) AS BIGINT) AS orphan_units,
       COALESCE(SUM(total_price) FILTER (WHERE null_sku OR unknown), CAST(0 AS DOUBLE)) AS orphan_revenue
FROM t GROUP BY dt
