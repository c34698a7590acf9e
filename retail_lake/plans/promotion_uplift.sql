-- Promotions by a walk over every product and day with its prices in effect.
WITH {{curated}}, {{day_rows}},
last AS (SELECT MAX(dt) AS d FROM store_transactions),
days AS (
    SELECT f.sku, CAST(f.first + CAST(k AS INTEGER) AS DATE) AS day
    FROM (SELECT sku, MIN(dt) AS first FROM day_rows GROUP BY sku) f, last, range(0, 400) AS r(k)
    WHERE f.first + CAST(k AS INTEGER) <= last.d
),
priced AS (
    SELECT d.sku, d.day, r.regular_price, r.sale_price, COALESCE(r.sale_price < r.regular_price, FALSE) AS promoted,
           COALESCE(s.units, 0) AS units, COALESCE(s.revenue, 0) AS revenue
    FROM days d ASOF JOIN day_rows r ON d.sku = r.sku AND d.day >= r.dt
    LEFT JOIN (SELECT sku, dt, SUM(quantity) AS units, SUM(total_price) AS revenue FROM store_transactions GROUP BY ALL) s
      ON s.sku = d.sku AND s.dt = d.day
),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY sku, regular_price, sale_price ORDER BY day) AS INTEGER) AS run
    FROM priced WHERE promoted
),
promotions AS (
    SELECT sku, MIN(day) AS start_dt, MAX(day) AS end_dt, CAST(COUNT(*) AS INTEGER) AS days, regular_price, sale_price,
           CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DOUBLE) AS revenue
    FROM runs GROUP BY sku, regular_price, sale_price, run
),
compared AS (
    SELECT p.*, (SELECT AVG(units) FROM priced b WHERE b.sku = p.sku AND NOT b.promoted
                 AND b.day BETWEEN p.start_dt - 28 AND p.start_dt - 1) AS baseline
    FROM promotions p
)
SELECT *, CASE WHEN baseline > 0 THEN (units / days - baseline) / baseline * 100 END AS uplift_pct FROM compared
