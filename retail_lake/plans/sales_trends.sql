-- Daily store revenue and its trailing seven-day revenue.
WITH {{curated}}, {{inventory_current}}, {{gold}},
per_day AS (SELECT store_id, dt, SUM(revenue) AS revenue FROM gold WHERE store_id IS NOT NULL GROUP BY store_id, dt)
SELECT store_id, dt, revenue,
       SUM(revenue) OVER (PARTITION BY store_id ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
           AS revenue_7d
FROM per_day
