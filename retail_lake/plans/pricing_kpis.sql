-- Daily pricing KPIs per category.
WITH {{curated}}
SELECT dt, category,
       COUNT(DISTINCT sku) AS products,
       COUNT(*) AS records,
       CASE WHEN COUNT(on_sale) > 0
            THEN CAST(COUNT(*) FILTER (WHERE on_sale) AS DOUBLE) / COUNT(on_sale) END AS on_sale_share,
       AVG(regular_price) AS avg_regular_price,
       AVG(sale_price) AS avg_sale_price,
       AVG(discount_pct) AS avg_discount_pct,
       MAX(discount_pct) AS max_discount_pct
FROM curated WHERE dt IS NOT NULL
GROUP BY dt, category
