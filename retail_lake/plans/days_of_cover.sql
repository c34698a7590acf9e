-- Days of available stock at the trailing seven-day sales rate.
WITH {{inventory_current}},
daily AS (SELECT sku, store_id, dt, SUM(quantity) AS units FROM store_transactions GROUP BY sku, store_id, dt),
joined AS (
    SELECT i.dt, i.sku, i.store_id, i.stock_on_hand - i.stock_reserved AS available,
           CAST(COALESCE((SELECT SUM(d.units) FROM daily d
                          WHERE d.sku = i.sku AND d.store_id = i.store_id
                            AND d.dt BETWEEN i.dt - 6 AND i.dt), 0) AS BIGINT) AS units_7d
    FROM inventory_current i WHERE i.sku IS NOT NULL
)
SELECT dt, sku, store_id, available, units_7d,
       CASE WHEN units_7d > 0 AND available IS NOT NULL
            THEN available / (CAST(units_7d AS DOUBLE) / 7) END AS days_of_cover
FROM joined
