-- The demand forecast built from sales and stock up to a week before the last
-- sale day, scored per store on the held-out week against a same-weekday
-- naive forecast.
WITH cut AS (SELECT MAX(dt) - 7 AS d FROM store_transactions),
seen_sales AS (SELECT * FROM store_transactions WHERE dt <= (SELECT d FROM cut)),
seen_inventory AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dt, sku, store_id
            ORDER BY ingested_at DESC NULLS LAST, stock_on_hand DESC NULLS LAST,
                     stock_reserved DESC NULLS LAST) AS rn
        FROM store_stock WHERE dt <= (SELECT d FROM cut)
    ) WHERE rn = 1
),
{{forecast_days}},
sold AS (
    SELECT sku, store_id, dt, SUM(quantity) AS actual FROM store_transactions
    WHERE dt > (SELECT d FROM cut) AND sku IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
),
week_before AS (
    SELECT sku, store_id, CAST(dt + 7 AS DATE) AS dt, SUM(quantity) AS naive FROM store_transactions
    WHERE dt > (SELECT d FROM cut) - 7 AND dt <= (SELECT d FROM cut) GROUP BY ALL
),
scored AS (
    SELECT store_id, sku, COALESCE(f.forecast_units, 0) AS forecast_units, COALESCE(s.actual, 0) AS actual,
           COALESCE(n.naive, 0) AS naive
    FROM planned f
    FULL JOIN sold s USING (sku, store_id, dt)
    LEFT JOIN week_before n USING (sku, store_id, dt)
)
SELECT store_id, COUNT(DISTINCT sku) AS skus, COUNT(*) AS days, CAST(SUM(actual) AS BIGINT) AS actual_units,
       SUM(forecast_units) AS forecast_units, AVG(forecast_units - actual) AS bias,
       AVG(abs(forecast_units - actual)) AS mae, sqrt(AVG((forecast_units - actual) * (forecast_units - actual))) AS rmse,
       sqrt(AVG((naive - actual) * (naive - actual))) AS naive_rmse
FROM scored GROUP BY store_id
