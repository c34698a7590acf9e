-- Next-week daily forecast per product and store that was ever stocked or sold:
-- weekday mean of four weeks blended with the mean of two, sell-out days left
-- out unless every day sold out; reorder units cover the week, safety stock apart.
WITH {{inventory_current}},
seen_sales AS (SELECT * FROM store_transactions),
seen_inventory AS (SELECT * FROM inventory_current),
{{forecast_days}},
week AS (SELECT sku, store_id, SUM(forecast_units) AS week_units FROM planned GROUP BY sku, store_id)
SELECT p.sku, p.store_id, p.dt, p.forecast_units, w.week_units, p.available_now AS available,
       CAST(ceil(round(greatest(0.0, w.week_units - COALESCE(p.available_now, 0)), 6)) AS BIGINT) AS reorder_units,
       1.65 * sqrt(7.0) * p.spread AS safety_units
FROM planned p JOIN week w ON p.sku = w.sku AND p.store_id = w.store_id
