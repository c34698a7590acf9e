-- Weekly revenue per category and change against the previous week.
WITH {{curated}}, {{inventory_current}}, {{gold}},
weekly AS (
    SELECT CAST(date_trunc('week', dt) AS DATE) AS week, category, SUM(revenue) AS revenue
    FROM gold GROUP BY ALL
)
SELECT w.week, w.category, w.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue > 0 THEN (w.revenue - p.revenue) / p.revenue * 100 END AS growth_pct
FROM weekly w LEFT JOIN weekly p
  ON p.week = w.week - INTERVAL 7 DAY AND p.category IS NOT DISTINCT FROM w.category
