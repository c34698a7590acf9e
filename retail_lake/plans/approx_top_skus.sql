-- Top 20 SKUs by units sold (exact).
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units
FROM (SELECT sku, CAST(SUM(quantity) AS BIGINT) AS units FROM store_transactions
      WHERE sku IS NOT NULL GROUP BY sku)
ORDER BY units DESC, sku LIMIT 20
