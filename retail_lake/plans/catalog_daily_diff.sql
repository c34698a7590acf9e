-- SKUs added, removed or changed between consecutive ingest days.
WITH {{curated}}, {{day_rows}},
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM day_rows)),
pairs AS (SELECT dt, prev_dt FROM days WHERE prev_dt IS NOT NULL),
cur AS (SELECT d.sku, p.dt, p.prev_dt, d.name, d.category, d.regular_price, d.sale_price
        FROM day_rows d JOIN pairs p ON d.dt = p.dt),
prv AS (SELECT d.sku, p.dt, p.prev_dt, d.name, d.category, d.regular_price, d.sale_price
        FROM day_rows d JOIN pairs p ON d.dt = p.prev_dt)
SELECT COALESCE(c.dt, v.dt) AS dt, COALESCE(c.prev_dt, v.prev_dt) AS prev_dt,
       COALESCE(c.sku, v.sku) AS sku,
       CASE WHEN v.sku IS NULL THEN 'added'
            WHEN c.sku IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prv v ON c.sku = v.sku AND c.dt = v.dt
WHERE v.sku IS NULL OR c.sku IS NULL
   OR c.name IS DISTINCT FROM v.name OR c.category IS DISTINCT FROM v.category
   OR c.regular_price IS DISTINCT FROM v.regular_price OR c.sale_price IS DISTINCT FROM v.sale_price
