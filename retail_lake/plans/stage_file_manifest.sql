-- Per staged file: rows, keys, repeats, day range, run date, load state.
WITH per_file AS (
    SELECT stage_file, COUNT(*) AS rows, COUNT(DISTINCT (dt, sku, store_id)) AS keys,
           MIN(dt) AS min_dt, MAX(dt) AS max_dt, MIN(ingested_at) AS ingested_at
    FROM kpi_stage GROUP BY stage_file
)
SELECT stage_file, rows, keys, rows - keys AS repeated_keys, min_dt, max_dt,
       CAST(TRY_STRPTIME(NULLIF(regexp_extract(stage_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1), ''),
                         '%Y-%m-%d') AS DATE) AS run_date,
       ingested_at,
       stage_file IN (SELECT DISTINCT source_file FROM kpi_facts) AS loaded
FROM per_file
