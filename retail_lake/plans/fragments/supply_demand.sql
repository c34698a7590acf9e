terms AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, pack_size DESC NULLS LAST,
                                                lead_days DESC NULLS LAST) AS rn FROM supply_terms) WHERE rn = 1
),
used AS (
    SELECT p.*, CASE WHEN t.lead_days >= 0 THEN t.lead_days ELSE 7 END AS lead_days,
           CASE WHEN t.pack_size >= 1 THEN t.pack_size ELSE 1 END AS pack_size
    FROM supply_pairs p LEFT JOIN terms t ON t.sku = p.sku
),
needed AS (
    SELECT *, round(list_sum(list_transform(range(lead_days + 7), lambda i: week[i % 7 + 1])), 6) AS demand_units FROM used
)
