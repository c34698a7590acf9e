-- Per sale day: late arrivals and what they carried.
WITH t AS (
    SELECT *, epoch_us(ingested_at) >= (CAST(dt - DATE '1970-01-01' AS BIGINT) + 2) * 86400000000 AS late
    FROM store_transactions
)
SELECT dt, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE late), 0) AS BIGINT) AS late_units,
       COALESCE(SUM(total_price) FILTER (WHERE late), CAST(0 AS DOUBLE)) AS late_revenue,
       MAX((epoch_us(ingested_at) - epoch_us(ts)) / 3600000000.0)::DOUBLE AS max_delay_hours
FROM t GROUP BY dt
