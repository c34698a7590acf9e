-- Product-store-days with available stock below 10.
WITH {{inventory_current}}
SELECT dt, sku, store_id, stock_on_hand, stock_reserved, stock_on_hand - stock_reserved AS available
FROM inventory_current
WHERE stock_on_hand - stock_reserved < 10
