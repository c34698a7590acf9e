-- Every sale once, with the product version valid on its day.
WITH history AS ({{catalog_history}}),
sold AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn
                        FROM store_transactions) WHERE rn = 1)
SELECT s.transaction_id, s.sku, s.store_id, s.quantity, s.unit_price, s.total_price, s.ts, s.dt,
       h.valid_from AS product_from, h.name AS product_name, h.category, h.regular_price,
       h.regular_price * s.quantity AS list_value
FROM sold s LEFT JOIN history h ON h.sku = s.sku AND h.valid_from <= s.dt AND (h.valid_to IS NULL OR s.dt < h.valid_to)
