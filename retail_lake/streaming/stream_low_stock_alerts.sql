-- First low-availability snapshot per product, store and day, by arrival.
SELECT dt, sku, store_id, alert_at, available, stock_on_hand, stock_reserved FROM (
    SELECT dt, sku, store_id, ingested_at AS alert_at, stock_on_hand - stock_reserved AS available,
           stock_on_hand, stock_reserved,
           row_number() OVER (PARTITION BY dt, sku, store_id
                              ORDER BY ingested_at, stock_on_hand - stock_reserved) AS rn
    FROM store_stock WHERE stock_on_hand - stock_reserved < 10
) WHERE rn = 1
