-- Daily stock health per store from the current snapshots.
WITH {{inventory_current}},
units AS (SELECT dt, sku, store_id, SUM(quantity) AS units FROM store_transactions GROUP BY dt, sku, store_id)
SELECT i.dt, i.store_id, COUNT(*) AS skus,
       CAST(SUM(i.stock_on_hand) AS BIGINT) AS on_hand,
       CAST(SUM(i.stock_reserved) AS BIGINT) AS reserved,
       COUNT(*) FILTER (WHERE i.stock_on_hand - i.stock_reserved < 10) AS low_stock_skus,
       AVG(CASE WHEN u.units > i.stock_on_hand THEN 1.0 ELSE 0.0 END)::DOUBLE AS stock_out_rate
FROM inventory_current i
LEFT JOIN units u ON i.dt = u.dt AND i.sku = u.sku AND i.store_id = u.store_id
GROUP BY i.dt, i.store_id
