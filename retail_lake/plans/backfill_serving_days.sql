-- The serving table with every day of the range that has KPI rows replaced by them.
WITH {{curated}}, {{inventory_current}}, {{gold}},
rebuilt AS (SELECT * FROM gold WHERE dt BETWEEN DATE '2024-02-01' AND DATE '2024-02-15')
SELECT *, 'backfill/2024-02-01_2024-02-15/20240301T000000' AS source_file, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS loaded_at FROM rebuilt
UNION ALL
SELECT * FROM kpi_facts WHERE dt NOT IN (SELECT dt FROM rebuilt)
