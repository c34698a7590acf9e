last AS (SELECT MAX(dt) AS d FROM seen_sales),
units AS (
    SELECT sku, store_id, dt, SUM(quantity) AS units FROM seen_sales
    WHERE sku IS NOT NULL AND store_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
),
stock AS (
    SELECT * FROM seen_inventory
    WHERE sku IS NOT NULL AND store_id IS NOT NULL AND dt <= (SELECT d FROM last)
),
hist AS (
    SELECT p.sku, p.store_id, CAST((SELECT d FROM last) - CAST(k AS INTEGER) AS DATE) AS day, k AS age,
           CAST(COALESCE(u.units, 0) AS DOUBLE) AS units,
           s.dt IS NOT NULL AND (s.stock_on_hand IS NULL OR COALESCE(u.units, 0) >= s.stock_on_hand) AS sold_out
    FROM (SELECT sku, store_id FROM units UNION SELECT sku, store_id FROM stock) p
    CROSS JOIN range(0, 28) AS r(k)
    LEFT JOIN units u ON u.sku = p.sku AND u.store_id = p.store_id AND u.dt = (SELECT d FROM last) - CAST(k AS INTEGER)
    LEFT JOIN stock s ON s.sku = p.sku AND s.store_id = p.store_id AND s.dt = (SELECT d FROM last) - CAST(k AS INTEGER)
),
recent AS (
    SELECT sku, store_id,
           COALESCE(AVG(units) FILTER (WHERE NOT sold_out), AVG(units)) AS recent_mean,
           COALESCE(STDDEV_SAMP(units) FILTER (WHERE NOT sold_out), STDDEV_SAMP(units)) AS spread
    FROM hist WHERE age < 14 GROUP BY sku, store_id
),
by_weekday AS (
    SELECT sku, store_id, dayofweek(day) AS weekday,
           COALESCE(AVG(units) FILTER (WHERE NOT sold_out), AVG(units)) AS weekday_mean
    FROM hist GROUP BY ALL
),
available AS (
    SELECT sku, store_id, arg_max_null(stock_on_hand - stock_reserved, dt) AS available_now
    FROM stock GROUP BY sku, store_id
),
planned AS (
    SELECT r.sku, r.store_id, CAST((SELECT d FROM last) + CAST(k AS INTEGER) AS DATE) AS dt, r.spread, a.available_now,
           0.5 * w.weekday_mean + 0.5 * r.recent_mean AS forecast_units
    FROM recent r
    CROSS JOIN range(1, 8) AS n(k)
    JOIN by_weekday w ON w.sku = r.sku AND w.store_id = r.store_id
         AND w.weekday = dayofweek((SELECT d FROM last) + CAST(k AS INTEGER))
    LEFT JOIN available a ON a.sku = r.sku AND a.store_id = r.store_id
)
