-- Per category: revenue against list value and the margin percentage.
WITH {{curated}}, {{inventory_current}}, {{gold}},
per_cat AS (
    SELECT category, SUM(revenue) AS revenue, SUM(regular_price * units_sold) AS list_value
    FROM gold WHERE regular_price IS NOT NULL AND revenue IS NOT NULL GROUP BY category
)
SELECT category, revenue, list_value,
       CASE WHEN revenue > 0 THEN (revenue - list_value) / revenue * 100 ELSE CAST(0 AS DOUBLE) END AS margin_pct
FROM per_cat
