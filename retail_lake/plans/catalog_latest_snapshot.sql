-- Each SKU's most recent curated row.
WITH {{curated}}
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sku
        ORDER BY dt DESC NULLS LAST, name ASC NULLS LAST, regular_price ASC NULLS LAST,
                 sale_price ASC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM curated WHERE sku IS NOT NULL
) WHERE rn = 1
