served_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dt, sku, store_id
            ORDER BY ingested_at DESC NULLS LAST, loaded_at DESC NULLS LAST,
                     source_file DESC NULLS LAST, regular_price DESC NULLS LAST,
                     product_name ASC NULLS LAST,
                     category ASC NULLS LAST, units_sold ASC NULLS LAST, revenue ASC NULLS LAST, avg_unit_price ASC NULLS LAST, sale_price ASC NULLS LAST, discount_pct ASC NULLS LAST, margin_pct ASC NULLS LAST, stock_on_hand ASC NULLS LAST, stock_reserved ASC NULLS LAST, stock_out_rate ASC NULLS LAST) AS rn
        FROM kpi_facts
    ) WHERE rn = 1
)
