-- Product rule suite over the curated rows.
WITH {{curated}},
c AS (
    SELECT COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE sku IS NULL) AS sku_not_null,
        COUNT(*) FILTER (WHERE dt IS NULL) AS dt_not_null,
        COUNT(*) FILTER (WHERE name IS NULL) AS name_not_null,
        COUNT(*) FILTER (WHERE regular_price IS NULL) AS regular_price_not_null,
        COUNT(*) FILTER (WHERE regular_price < 0) AS regular_price_min,
        COUNT(*) FILTER (WHERE sale_price < 0) AS sale_price_min,
        COUNT(*) FILTER (WHERE sale_price > regular_price) AS sale_not_above_regular,
        COUNT(*) FILTER (WHERE on_sale <> (sale_price < regular_price)) AS on_sale_consistent,
        COUNT(*) FILTER (WHERE abs(discount_pct - CASE WHEN regular_price > 0
                                   THEN (regular_price - sale_price) / regular_price * 100
                                   ELSE 0 END) > 1e-6) AS discount_consistent
    FROM curated
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (rows)) INTO NAME rule VALUE failed)
SELECT 'silver_products' AS suite, 'default_batch' AS batch_id, rule, rows, failed, failed = 0 AS success FROM u
