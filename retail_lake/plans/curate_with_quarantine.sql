-- Curated rows that break a product rule, with the rules they break.
WITH {{curated}},
tagged AS (
    SELECT *, list_filter([
        CASE WHEN sku IS NULL THEN 'sku_not_null' END,
        CASE WHEN dt IS NULL THEN 'dt_not_null' END,
        CASE WHEN name IS NULL THEN 'name_not_null' END,
        CASE WHEN NOT COALESCE(regular_price > 0, FALSE) THEN 'regular_price_positive' END,
        CASE WHEN sale_price IS NULL THEN 'sale_price_not_null' END,
        CASE WHEN NOT (sale_price >= 0 AND sale_price <= regular_price) THEN 'sale_price_range' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM curated
)
SELECT * FROM tagged WHERE len(failed_rules) > 0
