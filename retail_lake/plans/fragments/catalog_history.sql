
WITH {{curated}}, {{day_rows}},
flagged AS (
    SELECT sku, dt, name, category, regular_price, sale_price,
           CASE WHEN lag(dt) OVER (PARTITION BY sku ORDER BY dt) IS NULL
                  OR name IS DISTINCT FROM lag(name) OVER (PARTITION BY sku ORDER BY dt)
                  OR category IS DISTINCT FROM lag(category) OVER (PARTITION BY sku ORDER BY dt)
                  OR regular_price IS DISTINCT FROM lag(regular_price) OVER (PARTITION BY sku ORDER BY dt)
                  OR sale_price IS DISTINCT FROM lag(sale_price) OVER (PARTITION BY sku ORDER BY dt)
                THEN 1 ELSE 0 END AS is_new
    FROM day_rows
),
numbered AS (
    SELECT *, SUM(is_new) OVER (PARTITION BY sku ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM flagged
),
versions AS (
    SELECT sku, version, MIN(dt) AS valid_from, MIN(name) AS name, MIN(category) AS category,
           MIN(regular_price) AS regular_price, MIN(sale_price) AS sale_price
    FROM numbered GROUP BY sku, version
)
SELECT sku, valid_from, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
       name, category, regular_price, sale_price,
       lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) IS NULL AS is_current
FROM versions
