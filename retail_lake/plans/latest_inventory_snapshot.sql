-- Current stock snapshot per key and the number of versions seen.
SELECT sku, store_id, stock_on_hand, stock_reserved, ingested_at, dt, versions FROM (
    SELECT *, row_number() OVER (
               PARTITION BY dt, sku, store_id
               ORDER BY ingested_at DESC NULLS LAST, stock_on_hand DESC NULLS LAST,
                        stock_reserved DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY dt, sku, store_id) AS versions
    FROM store_stock
) WHERE rn = 1
