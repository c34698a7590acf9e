seen_sales AS (SELECT * FROM store_transactions),
seen_inventory AS (SELECT * FROM inventory_current),
{{forecast_days}},
supply_pairs AS (
    SELECT sku, store_id, ANY_VALUE(available_now) AS available, list_sum(list(forecast_units ORDER BY dt)) AS week_units,
           list(forecast_units ORDER BY dt) AS week
    FROM planned GROUP BY sku, store_id
)
