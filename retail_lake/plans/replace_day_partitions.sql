-- Serving table after overwriting the days of the 2024-02-20 staged run.
WITH {{stage_as_serving}},
batch AS (SELECT * FROM stage_as_serving WHERE contains(source_file, 'run_date=2024-02-20'))
SELECT * FROM kpi_facts WHERE dt NOT IN (SELECT DISTINCT dt FROM batch)
UNION ALL
SELECT * FROM batch
