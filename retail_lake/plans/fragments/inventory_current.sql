inventory_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dt, sku, store_id
            ORDER BY ingested_at DESC NULLS LAST, stock_on_hand DESC NULLS LAST,
                     stock_reserved DESC NULLS LAST) AS rn
        FROM store_stock
    ) WHERE rn = 1
)
