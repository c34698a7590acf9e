-- Runs of consecutive stock-out days per product and store.
WITH {{curated}}, {{inventory_current}}, {{gold}},
days AS (
    SELECT DISTINCT sku, store_id, dt FROM gold
    WHERE sku IS NOT NULL AND store_id IS NOT NULL AND stock_out_rate = 1.0
),
islands AS (
    SELECT *, dt - CAST(row_number() OVER (PARTITION BY sku, store_id ORDER BY dt) AS INTEGER) AS island
    FROM days
)
SELECT sku, store_id, MIN(dt) AS streak_start, MAX(dt) AS streak_end, CAST(COUNT(*) AS INTEGER) AS days
FROM islands GROUP BY sku, store_id, island
