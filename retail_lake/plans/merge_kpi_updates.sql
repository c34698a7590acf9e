-- Serving table after upserting each staged key's newest row.
WITH {{staged_winners}},
winners AS (
    SELECT dt, sku, product_name, category, store_id, CAST(units_sold AS INTEGER) AS units_sold,
           revenue, avg_unit_price, regular_price, sale_price, discount_pct, margin_pct,
           stock_on_hand, stock_reserved, stock_out_rate, ingested_at,
           stage_file AS source_file, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS loaded_at
    FROM staged_winners
)
SELECT f.* FROM kpi_facts f
WHERE NOT EXISTS (
    SELECT 1 FROM winners w
    WHERE w.dt IS NOT DISTINCT FROM f.dt AND w.sku IS NOT DISTINCT FROM f.sku
      AND w.store_id IS NOT DISTINCT FROM f.store_id)
UNION ALL
SELECT * FROM winners
