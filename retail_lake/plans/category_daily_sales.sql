-- Daily units, revenue, SKUs and stores per category.
WITH {{curated}}, {{inventory_current}}, {{gold}}
SELECT dt, category, COUNT(DISTINCT sku) AS skus, COUNT(DISTINCT store_id) AS stores,
       CAST(SUM(units_sold) AS BIGINT) AS units, SUM(revenue) AS revenue
FROM gold GROUP BY dt, category
