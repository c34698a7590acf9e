-- Days on which a SKU's regular or sale price changed, plus its first day.
WITH {{curated}}, {{day_rows}},
w AS (
    SELECT sku, dt, regular_price, sale_price,
           lag(dt) OVER (PARTITION BY sku ORDER BY dt) AS prev_dt,
           lag(regular_price) OVER (PARTITION BY sku ORDER BY dt) AS prev_regular_price,
           lag(sale_price) OVER (PARTITION BY sku ORDER BY dt) AS prev_sale_price
    FROM day_rows
),
c AS (
    SELECT *, CASE
        WHEN prev_dt IS NULL THEN 'first'
        WHEN regular_price IS DISTINCT FROM prev_regular_price
             AND sale_price IS DISTINCT FROM prev_sale_price THEN 'both'
        WHEN regular_price IS DISTINCT FROM prev_regular_price THEN 'regular'
        WHEN sale_price IS DISTINCT FROM prev_sale_price THEN 'sale'
    END AS change
    FROM w
)
SELECT sku, dt, prev_dt, regular_price, sale_price, prev_regular_price, prev_sale_price, change
FROM c WHERE change IS NOT NULL
