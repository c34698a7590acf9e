-- Hourly revenue per store by UTC sale hour; rows arriving more than six hours
-- after the hour ended are counted as late.
WITH t AS (
    SELECT store_id, quantity, total_price,
           to_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600 AS BIGINT)) AS window_start,
           epoch_us(ingested_at) <= (floor(epoch_us(ts) / 3600000000) + 7) * 3600000000 AS counted
    FROM store_transactions WHERE ts IS NOT NULL
)
SELECT store_id, window_start,
       COUNT(*) FILTER (WHERE counted) AS lines,
       CAST(SUM(quantity) FILTER (WHERE counted) AS BIGINT) AS units,
       SUM(total_price) FILTER (WHERE counted) AS revenue,
       COUNT(*) FILTER (WHERE NOT counted) AS late_rows
FROM t GROUP BY store_id, window_start
HAVING COUNT(*) FILTER (WHERE counted) > 0
