-- First delivery of each sale message and its delivery count.
SELECT transaction_id, sku, store_id, quantity, unit_price, total_price, ts, ingested_at, dt, deliveries
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn,
           COUNT(*) OVER (PARTITION BY transaction_id) AS deliveries
    FROM store_transactions
) WHERE rn = 1
