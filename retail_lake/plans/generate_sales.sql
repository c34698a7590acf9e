-- Seeded sale lines: 500 per day for the 30 days to 2024-02-29, drawn from the
-- catalog's distinct priced pairs numbered in (md5 bucket, sku, price) order.
WITH {{curated}},
pool AS (
    SELECT sku, sale_price,
           row_number() OVER (ORDER BY CAST(('0x' || substr(md5(CAST(sku AS VARCHAR)), 1, 3)) AS INTEGER),
                                       sku, sale_price) - 1 AS pool_index
    FROM (SELECT DISTINCT sku, sale_price FROM curated WHERE sku IS NOT NULL AND sale_price IS NOT NULL)
),
size AS (SELECT COUNT(*) AS n FROM pool),
lines AS (
    SELECT CAST(DATE '2024-02-29' - CAST(i // 500 AS INTEGER) AS DATE) AS dt, i % 500 AS seq
    FROM range(30 * 500) AS t(i)
),
drawn AS (
    SELECT dt, seq,
        CAST(('0x' || substr(md5(concat_ws('|', '42', 'pick', strftime(dt, '%Y-%m-%d'), seq)), 1, 8)) AS BIGINT)
            % (SELECT n FROM size) AS pool_index,
        1 + CAST(('0x' || substr(md5(concat_ws('|', '42', 'quantity', strftime(dt, '%Y-%m-%d'), seq)), 1, 8)) AS BIGINT) % 5
            AS quantity,
        1 + CAST(('0x' || substr(md5(concat_ws('|', '42', 'store', strftime(dt, '%Y-%m-%d'), seq)), 1, 8)) AS BIGINT) % 5
            AS store_id,
        CAST(('0x' || substr(md5(concat_ws('|', '42', 'second', strftime(dt, '%Y-%m-%d'), seq)), 1, 8)) AS BIGINT) % 46800
            AS second,
        md5(concat_ws('|', '42', 'transaction', strftime(dt, '%Y-%m-%d'), seq)) AS h
    FROM lines
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
           || substr(h, 21, 12) AS transaction_id,
       p.sku, CAST(d.store_id AS INTEGER) AS store_id, CAST(d.quantity AS INTEGER) AS quantity,
       p.sale_price AS unit_price, p.sale_price * d.quantity AS total_price,
       to_timestamp((d.dt - DATE '1970-01-01') * 86400 + 32400 + d.second) AS ts,
       TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingested_at, d.dt
FROM drawn d JOIN pool p ON d.pool_index = p.pool_index
