-- The first moment of each day by which a store had sold its opening stock.
WITH {{inventory_current}},
sold AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn
                        FROM store_transactions) WHERE rn = 1 AND ts IS NOT NULL),
moments AS (
    SELECT s.dt, s.sku, s.store_id, i.stock_on_hand AS opening_stock, s.ts,
           (SELECT SUM(quantity) FROM sold e WHERE e.dt = s.dt AND e.sku = s.sku AND e.store_id = s.store_id AND e.ts <= s.ts) AS upto,
           (SELECT SUM(quantity) FROM sold e WHERE e.dt = s.dt AND e.sku = s.sku AND e.store_id = s.store_id AND e.ts > s.ts) AS later
    FROM sold s JOIN inventory_current i ON i.sku = s.sku AND i.store_id = s.store_id AND i.dt = s.dt - 1 AND i.stock_on_hand > 0
)
SELECT dt, sku, store_id, ANY_VALUE(opening_stock) AS opening_stock, MIN(ts) AS sold_out_at,
       CAST(COALESCE(arg_min(COALESCE(later, 0), ts), 0) AS BIGINT) AS units_after
FROM moments WHERE upto >= opening_stock GROUP BY dt, sku, store_id
