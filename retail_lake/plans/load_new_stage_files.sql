-- Staged rows of files the serving table does not hold yet.
WITH {{stage_as_serving}}
SELECT * FROM stage_as_serving
WHERE source_file NOT IN (SELECT DISTINCT source_file FROM kpi_facts)
