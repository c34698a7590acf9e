-- One row per store and day: sales from the KPI mart, stock health from the current snapshots.
WITH {{curated}}, {{inventory_current}}, {{gold}},
sold AS (
    SELECT dt, store_id, SUM(revenue) AS revenue, CAST(SUM(units_sold) AS BIGINT) AS units_sold,
           COUNT(DISTINCT sku) AS skus_sold, COUNT(*) FILTER (WHERE stock_out_rate = 1.0) AS stock_outs
    FROM gold WHERE store_id IS NOT NULL GROUP BY dt, store_id
),
stocked AS (
    SELECT dt, store_id, COUNT(*) AS skus_stocked,
           COUNT(*) FILTER (WHERE stock_on_hand - stock_reserved < 10) AS low_stock_skus
    FROM inventory_current WHERE store_id IS NOT NULL GROUP BY dt, store_id
)
SELECT COALESCE(s.dt, k.dt) AS dt, COALESCE(s.store_id, k.store_id) AS store_id, s.revenue,
       COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.skus_sold, 0) AS skus_sold,
       COALESCE(s.stock_outs, 0) AS stock_outs, COALESCE(k.skus_stocked, 0) AS skus_stocked,
       COALESCE(k.low_stock_skus, 0) AS low_stock_skus
FROM sold s FULL OUTER JOIN stocked k ON s.dt = k.dt AND s.store_id = k.store_id
