day_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku, dt
            ORDER BY name ASC NULLS LAST, regular_price ASC NULLS LAST,
                     sale_price ASC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM curated WHERE sku IS NOT NULL AND dt IS NOT NULL
    ) WHERE rn = 1
)
