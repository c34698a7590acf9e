-- Days of a store and category that are far from the 28 days before, idle days as 0.
WITH {{curated}},
categories AS (
    SELECT * EXCLUDE (rn) FROM (SELECT sku, category, row_number() OVER (
        PARTITION BY sku ORDER BY dt DESC NULLS LAST, name NULLS LAST, regular_price NULLS LAST, sale_price NULLS LAST,
        category NULLS LAST) AS rn FROM curated WHERE sku IS NOT NULL) WHERE rn = 1
),
sold AS (
    SELECT t.store_id, c.category, t.dt, SUM(t.quantity) AS units
    FROM store_transactions t LEFT JOIN categories c ON c.sku = t.sku WHERE t.store_id IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT f.store_id, f.category, CAST(f.first + CAST(k AS INTEGER) AS DATE) AS dt, CAST(COALESCE(s.units, 0) AS BIGINT) AS units
    FROM (SELECT store_id, category, MIN(dt) AS first FROM sold GROUP BY ALL) f CROSS JOIN range(0, 400) AS r(k)
    LEFT JOIN sold s ON s.store_id = f.store_id AND s.category IS NOT DISTINCT FROM f.category AND s.dt = f.first + CAST(k AS INTEGER)
    WHERE f.first + CAST(k AS INTEGER) <= (SELECT MAX(dt) FROM store_transactions)
),
rated AS (
    SELECT *, COUNT(*) OVER before AS n, SUM(units) OVER before AS total, SUM(units * units) OVER before AS squares
    FROM filled WINDOW before AS (PARTITION BY store_id, category ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT dt, store_id, category, units, total / 28 AS mean_28d, sqrt(CAST(28 * squares - total * total AS DOUBLE)) / 28 AS sd_28d,
       CASE WHEN 28 * units > total THEN 'spike' ELSE 'drop' END AS kind
FROM rated WHERE n = 28 AND (28 * units - total) * (28 * units - total) > 9 * (28 * squares - total * total)
