-- Sales rule suite over the sale lines.
WITH keyed AS (SELECT *, COUNT(*) OVER (PARTITION BY transaction_id) AS id_rows FROM store_transactions),
c AS (
    SELECT COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id_not_null,
        COUNT(*) FILTER (WHERE sku IS NULL) AS sku_not_null,
        COUNT(*) FILTER (WHERE store_id IS NULL) AS store_id_not_null,
        COUNT(*) FILTER (WHERE unit_price IS NULL) AS unit_price_not_null,
        COUNT(*) FILTER (WHERE ts IS NULL) AS ts_not_null,
        COUNT(*) FILTER (WHERE quantity < 1) AS quantity_positive,
        COUNT(*) FILTER (WHERE NOT (store_id BETWEEN 1 AND 5)) AS store_id_values,
        COUNT(*) FILTER (WHERE unit_price < 0) AS unit_price_min,
        COUNT(*) FILTER (WHERE abs(total_price - unit_price * quantity) > 0.005) AS line_total,
        COUNT(*) FILTER (WHERE DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) <> dt) AS ts_on_dt,
        COUNT(*) FILTER (WHERE id_rows > 1) AS transaction_id_unique
    FROM keyed
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (rows)) INTO NAME rule VALUE failed)
SELECT 'silver_sales' AS suite, 'default_batch' AS batch_id, rule, rows, failed, failed = 0 AS success FROM u
