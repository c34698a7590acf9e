-- Per category: SKUs, units, revenue and share of total revenue.
WITH {{curated}}, {{inventory_current}}, {{gold}},
per_cat AS (
    SELECT category, COUNT(DISTINCT sku) AS skus, CAST(SUM(units_sold) AS BIGINT) AS units,
           SUM(revenue) AS revenue
    FROM gold GROUP BY category
)
SELECT category, skus, units, revenue,
       CASE WHEN (SELECT SUM(revenue) FROM per_cat) <> 0
            THEN revenue / (SELECT SUM(revenue) FROM per_cat) END AS revenue_share
FROM per_cat
