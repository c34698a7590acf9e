-- Keys loaded more than once and whether the copies disagree.
SELECT dt, sku, store_id, COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at,
       COUNT(DISTINCT (product_name, category, units_sold, revenue, avg_unit_price, regular_price,
                       sale_price, discount_pct, margin_pct, stock_on_hand, stock_reserved,
                       stock_out_rate)) > 1 AS conflicting
FROM kpi_facts GROUP BY dt, sku, store_id HAVING COUNT(*) > 1
