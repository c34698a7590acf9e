-- Each stock snapshot, the nearest earlier one, and the sales between the two.
WITH {{inventory_current}},
snapshots AS (SELECT * FROM inventory_current WHERE sku IS NOT NULL AND stock_on_hand IS NOT NULL),
sold AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn
                        FROM store_transactions) WHERE rn = 1),
pairs AS (
    SELECT c.sku, c.store_id, c.dt, MAX(p.dt) AS prev_dt, arg_max(p.stock_on_hand, p.dt) AS opening,
           ANY_VALUE(c.stock_on_hand) AS closing
    FROM snapshots c JOIN snapshots p ON p.sku = c.sku AND p.store_id = c.store_id AND p.dt < c.dt GROUP BY ALL
),
counted AS (
    SELECT p.*, CAST(COALESCE((SELECT SUM(quantity) FROM sold s WHERE s.sku = p.sku AND s.store_id = p.store_id
                               AND s.dt > p.prev_dt AND s.dt <= p.dt), 0) AS BIGINT) AS units_sold
    FROM pairs p
)
SELECT *, CAST(greatest(closing - opening + units_sold, 0) AS BIGINT) AS received,
       CAST(greatest(opening - closing - units_sold, 0) AS BIGINT) AS missing
FROM counted
