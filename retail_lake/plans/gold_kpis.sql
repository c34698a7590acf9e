-- KPI mart: sales groups joined to each SKU's latest catalog row and the
-- current stock snapshot.
WITH {{curated}}, {{inventory_current}}, {{gold}}
SELECT * FROM gold
