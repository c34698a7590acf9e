-- Sale lines breaking a row rule, with the rules they break.
WITH tagged AS (
    SELECT *, list_filter([
        CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null' END,
        CASE WHEN sku IS NULL THEN 'sku_not_null' END,
        CASE WHEN store_id IS NULL THEN 'store_id_not_null' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price_not_null' END,
        CASE WHEN ts IS NULL THEN 'ts_not_null' END,
        CASE WHEN quantity < 1 THEN 'quantity_positive' END,
        CASE WHEN NOT (store_id BETWEEN 1 AND 5) THEN 'store_id_values' END,
        CASE WHEN unit_price < 0 THEN 'unit_price_min' END,
        CASE WHEN abs(total_price - unit_price * quantity) > 0.005 THEN 'line_total' END,
        CASE WHEN DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) <> dt THEN 'ts_on_dt' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM store_transactions
)
SELECT * FROM tagged WHERE len(failed_rules) > 0
