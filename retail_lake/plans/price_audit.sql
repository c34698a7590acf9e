-- Sale lines priced away from the catalog sale price in effect that day.
WITH {{curated}}, {{day_rows}},
lines AS (SELECT * FROM store_transactions WHERE sku IS NOT NULL AND unit_price IS NOT NULL),
matched AS (
    SELECT l.transaction_id, l.dt, l.sku, l.store_id, l.unit_price,
           d.dt AS catalog_dt, d.sale_price AS catalog_sale_price
    FROM lines l ASOF JOIN day_rows d ON l.sku = d.sku AND l.dt >= d.dt
)
SELECT transaction_id, dt, sku, store_id, unit_price, catalog_dt, catalog_sale_price,
       unit_price - catalog_sale_price AS diff
FROM matched
WHERE catalog_sale_price IS NOT NULL AND abs(unit_price - catalog_sale_price) > 0.005
