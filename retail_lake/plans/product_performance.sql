-- Per SKU: units, revenue and revenue rank within its category.
WITH {{curated}}, {{inventory_current}}, {{gold}},
per_sku AS (
    SELECT sku, MIN(product_name) AS product_name, MIN(category) AS category,
           CAST(SUM(units_sold) AS BIGINT) AS units, SUM(revenue) AS revenue
    FROM gold WHERE sku IS NOT NULL GROUP BY sku
)
SELECT sku, product_name, category, units, revenue,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, sku ASC) AS INTEGER)
           AS category_rank
FROM per_sku
