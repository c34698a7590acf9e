-- Sales per store and UTC hour of day.
SELECT store_id, CAST(floor(epoch_us(ts) / 3600000000) % 24 AS INTEGER) AS hour,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, SUM(total_price) AS revenue,
       COUNT(DISTINCT dt) AS days
FROM store_transactions WHERE ts IS NOT NULL
GROUP BY ALL
