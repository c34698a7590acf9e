latest_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku
            ORDER BY dt DESC NULLS LAST, name ASC NULLS LAST, regular_price ASC NULLS LAST,
                     sale_price ASC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM curated WHERE sku IS NOT NULL
    ) WHERE rn = 1
),
sales_agg AS (
    SELECT dt, sku, store_id, SUM(quantity) AS units_sold, SUM(total_price) AS revenue,
           AVG(unit_price) AS avg_unit_price
    FROM store_transactions
    GROUP BY dt, sku, store_id
),
gold AS (
    SELECT
        a.dt, a.sku, p.name AS product_name, p.category, a.store_id,
        CAST(a.units_sold AS INTEGER) AS units_sold, a.revenue, a.avg_unit_price,
        p.regular_price, p.sale_price, p.discount_pct,
        CASE WHEN a.revenue > 0 THEN (a.revenue - p.regular_price * a.units_sold) / a.revenue * 100
             ELSE CAST(0 AS DOUBLE) END AS margin_pct,
        i.stock_on_hand, i.stock_reserved,
        CASE WHEN a.units_sold > i.stock_on_hand THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
            AS stock_out_rate,
        TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingested_at
    FROM sales_agg a
    LEFT JOIN inventory_current i ON a.dt = i.dt AND a.sku = i.sku AND a.store_id = i.store_id
    LEFT JOIN latest_products p ON a.sku = p.sku
)
