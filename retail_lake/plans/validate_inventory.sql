-- Inventory rule suite over the stock snapshots.
WITH keyed AS (SELECT *, COUNT(*) OVER (PARTITION BY dt, sku, store_id) AS key_rows FROM store_stock),
c AS (
    SELECT COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE sku IS NULL) AS sku_not_null,
        COUNT(*) FILTER (WHERE store_id IS NULL) AS store_id_not_null,
        COUNT(*) FILTER (WHERE dt IS NULL) AS dt_not_null,
        COUNT(*) FILTER (WHERE stock_on_hand IS NULL) AS stock_on_hand_not_null,
        COUNT(*) FILTER (WHERE stock_reserved IS NULL) AS stock_reserved_not_null,
        COUNT(*) FILTER (WHERE NOT (store_id BETWEEN 1 AND 5)) AS store_id_values,
        COUNT(*) FILTER (WHERE stock_on_hand < 0) AS stock_on_hand_min,
        COUNT(*) FILTER (WHERE NOT (stock_reserved >= 0 AND stock_reserved <= stock_on_hand)) AS reserved_within_on_hand,
        COUNT(*) FILTER (WHERE key_rows > 1) AS key_unique
    FROM keyed
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (rows)) INTO NAME rule VALUE failed)
SELECT 'silver_inventory' AS suite, 'default_batch' AS batch_id, rule, rows, failed, failed = 0 AS success FROM u
