-- Calendar days missing from each known product-store stock history.
WITH known AS (SELECT DISTINCT sku FROM product_feed WHERE sku IS NOT NULL),
days AS (
    SELECT DISTINCT s.sku, s.store_id, s.dt FROM store_stock s JOIN known k ON s.sku = k.sku
),
bounds AS (SELECT sku, store_id, MIN(dt) AS first_dt, MAX(dt) AS last_dt FROM days GROUP BY sku, store_id),
calendar AS (
    SELECT sku, store_id, CAST(d AS DATE) AS dt
    FROM bounds, generate_series(first_dt, last_dt, INTERVAL 1 DAY) AS g(d)
)
SELECT c.sku, c.store_id, c.dt
FROM calendar c ANTI JOIN days d ON c.sku = d.sku AND c.store_id = d.store_id AND c.dt = d.dt
