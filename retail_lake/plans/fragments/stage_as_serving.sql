stage_as_serving AS (
    SELECT dt, sku, product_name, category, store_id, CAST(units_sold AS INTEGER) AS units_sold,
           revenue, avg_unit_price, regular_price, sale_price, discount_pct, margin_pct,
           stock_on_hand, stock_reserved, stock_out_rate, ingested_at,
           stage_file AS source_file, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS loaded_at
    FROM kpi_stage
)
