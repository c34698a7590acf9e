-- Lines, units and revenue per category and discount band in effect.
WITH {{curated}}, {{day_rows}},
matched AS (
    SELECT l.quantity, l.total_price, d.category, d.discount_pct
    FROM (SELECT * FROM store_transactions WHERE sku IS NOT NULL) l
    ASOF JOIN day_rows d ON l.sku = d.sku AND l.dt >= d.dt
)
SELECT category,
       CASE WHEN discount_pct IS NULL THEN 'unknown'
            WHEN discount_pct <= 0 THEN 'none'
            WHEN discount_pct <= 10 THEN 'up_to_10'
            WHEN discount_pct <= 20 THEN '10_to_20'
            ELSE 'over_20' END AS band,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, SUM(total_price) AS revenue
FROM matched GROUP BY ALL
