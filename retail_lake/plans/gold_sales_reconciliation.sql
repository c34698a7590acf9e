-- Daily control totals: sales, KPI mart and fan-out mart.
WITH {{curated}}, {{inventory_current}}, {{gold}},
fanout AS (
    SELECT a.dt, a.revenue
    FROM sales_agg a
    LEFT JOIN store_stock i ON a.dt = i.dt AND a.sku = i.sku AND a.store_id = i.store_id
    LEFT JOIN curated p ON a.sku = p.sku
),
per_day AS (
    SELECT dt, CAST(SUM(quantity) AS BIGINT) AS sales_units, SUM(total_price) AS sales_revenue
    FROM store_transactions GROUP BY dt
),
g AS (SELECT dt, CAST(SUM(units_sold) AS BIGINT) AS gold_units, SUM(revenue) AS gold_revenue FROM gold GROUP BY dt),
f AS (SELECT dt, SUM(revenue) AS fanout_revenue FROM fanout GROUP BY dt)
SELECT s.dt, s.sales_units, s.sales_revenue, g.gold_units, g.gold_revenue, f.fanout_revenue,
       f.fanout_revenue - s.sales_revenue AS revenue_gap
FROM per_day s LEFT JOIN g ON s.dt = g.dt LEFT JOIN f ON s.dt = f.dt
