-- Daily sales KPIs per store.
SELECT dt, store_id, COUNT(DISTINCT transaction_id) AS transactions, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(total_price) AS revenue
FROM store_transactions GROUP BY dt, store_id
