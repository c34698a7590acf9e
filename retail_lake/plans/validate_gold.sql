-- KPI rule suite, one batch per staged file.
WITH keyed AS (SELECT *, COUNT(*) OVER (PARTITION BY stage_file, dt, sku, store_id) AS key_rows FROM kpi_stage),
c AS (
    SELECT stage_file AS batch_id, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE dt IS NULL) AS dt_not_null,
        COUNT(*) FILTER (WHERE store_id IS NULL) AS store_id_not_null,
        COUNT(*) FILTER (WHERE units_sold <= 0) AS units_positive,
        COUNT(*) FILTER (WHERE revenue < 0) AS revenue_min,
        COUNT(*) FILTER (WHERE stock_out_rate NOT IN (0.0, 1.0)) AS stock_out_flag,
        COUNT(*) FILTER (WHERE stock_reserved > stock_on_hand) AS reserved_within_on_hand,
        COUNT(*) FILTER (WHERE key_rows > 1) AS key_unique
    FROM keyed GROUP BY stage_file
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (batch_id, rows)) INTO NAME rule VALUE failed)
SELECT 'gold_kpis' AS suite, batch_id, rule, rows, failed, failed = 0 AS success FROM u
