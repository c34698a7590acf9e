-- Seeded stock levels for every catalog SKU, store 1..5 and day of the 30 days to 2024-02-29.
WITH skus AS (SELECT DISTINCT sku FROM product_feed WHERE sku IS NOT NULL),
grid AS (
    SELECT s.sku, CAST(d AS DATE) AS dt, st AS store_id
    FROM skus s,
         generate_series(DATE '2024-01-31', DATE '2024-02-29', INTERVAL 1 DAY) AS g(d),
         range(1, 6) AS r(st)
),
h AS (
    SELECT *,
        CAST(('0x' || substr(md5(concat_ws('|', '42', 'on_hand', strftime(dt, '%Y-%m-%d'), sku, store_id)), 1, 8)) AS BIGINT) AS h_on_hand,
        CAST(('0x' || substr(md5(concat_ws('|', '42', 'reserved', strftime(dt, '%Y-%m-%d'), sku, store_id)), 1, 8)) AS BIGINT) AS h_reserved
    FROM grid
),
lv AS (SELECT *, CAST(5 + h_on_hand % 46 AS INTEGER) AS stock_on_hand FROM h)
SELECT sku, CAST(store_id AS INTEGER) AS store_id, stock_on_hand,
       CAST(h_reserved % (stock_on_hand // 3 + 1) AS INTEGER) AS stock_reserved,
       TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingested_at, dt
FROM lv
