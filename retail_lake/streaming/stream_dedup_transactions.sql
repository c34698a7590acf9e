-- First arrival of each message, then every arrival more than 48 hours after
-- the last emitted one, walked per id with a recursive chain.
WITH RECURSIVE arrivals AS (
    SELECT DISTINCT transaction_id, ingested_at FROM store_transactions
),
chain(transaction_id, ingested_at) AS (
    SELECT transaction_id, MIN(ingested_at) FROM arrivals GROUP BY transaction_id
    UNION ALL
    SELECT c.transaction_id, n.next_at
    FROM chain c
    JOIN LATERAL (
        SELECT MIN(a.ingested_at) AS next_at FROM arrivals a
        WHERE a.transaction_id = c.transaction_id AND a.ingested_at > c.ingested_at + INTERVAL 48 HOUR
    ) n ON n.next_at IS NOT NULL
),
rows AS (SELECT DISTINCT * FROM store_transactions)
SELECT r.transaction_id, r.sku, r.store_id, r.quantity, r.unit_price, r.total_price, r.ts, r.ingested_at, r.dt
FROM rows r JOIN chain c ON r.transaction_id = c.transaction_id AND r.ingested_at = c.ingested_at
