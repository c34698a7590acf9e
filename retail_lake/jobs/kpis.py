"""KPI mart write jobs: gate on the KPI rule suite before writing, and refresh
only the days touched since the last run."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.jobs.state import read_watermark, write_watermark
from retail_lake.plans.kpis import DEFAULT_WATERMARK, gold_kpis, high_water_mark, touched_days
from retail_lake.plans.quality import gate, validate_gold
from retail_lake.schemas import GOLD_KPIS
from retail_lake.settings import new_scratch_dir
from retail_lake.sinks.partitioned import WriteReport, overwrite_partitions


@dataclass(frozen=True)
class GatedWrite:
    report: WriteReport
    success: bool
    rule_results: list[dict]


def write_gold_gated(gold: DataFrame, table_path: str, results_path: str | None = None,
                     fail_on_error: bool = True) -> GatedWrite:
    """Run the KPI suite on the rows, then replace their days in the KPI table.

    The rows are materialised once in the shared scratch folder so the suite
    and the write see the same data and the joins run once. On failure with
    ``fail_on_error`` the error names the failing rules and nothing is
    written. Rule results are stored with the run when ``results_path`` is
    given.
    """
    spark = gold.sparkSession
    staged = new_scratch_dir(spark, "gold")
    gold.write.parquet(staged)
    rows = spark.read.schema(GOLD_KPIS).parquet(staged)
    results = validate_gold(rows, batch_column=None, batch_id=staged.rsplit("/", 1)[-1])
    collected = [r.asDict() for r in results.collect()]
    if results_path:
        spark.createDataFrame(collected, results.schema).withColumn(
            "checked_at", F.current_timestamp()).coalesce(1).write.mode("append").json(results_path)
    # Raises, naming the failing rules, before anything is written.
    ok = gate(collected, fail_on_error)
    report = overwrite_partitions(rows, table_path, GOLD_KPIS)
    return GatedWrite(report, ok, collected)


def gold_kpis_job(sales: DataFrame, curated: DataFrame, stock: DataFrame, table_path: str,
                  run_ts: _dt.datetime, results_path: str | None = None,
                  fail_on_error: bool = True, product_snapshot: str = "latest") -> GatedWrite:
    """Build the KPI mart and write it behind the quality gate."""
    gold = gold_kpis(sales, curated, stock, run_ts, product_snapshot)
    return write_gold_gated(gold, table_path, results_path, fail_on_error)


def incremental_gold_refresh_job(spark: SparkSession, sales: DataFrame, curated: DataFrame,
                                 stock: DataFrame, table_path: str, state_path: str,
                                 run_ts: _dt.datetime,
                                 default_watermark: _dt.datetime = DEFAULT_WATERMARK) -> WriteReport:
    """Recompute the KPI days touched by rows that arrived after the stored
    watermark, replace those days, then store the new watermark.

    The watermark is stored only after the write succeeded, so a restart after
    a failed write recomputes from the old one.
    """
    watermark = read_watermark(spark, state_path) or default_watermark
    days = touched_days(sales, stock, watermark)
    gold = gold_kpis(sales.join(days, "dt", "left_semi"), curated,
                     stock.join(days, "dt", "left_semi"), run_ts)
    new_mark = high_water_mark(sales, stock).collect()[0]["watermark"]
    report = overwrite_partitions(gold, table_path, GOLD_KPIS)
    if new_mark is not None:
        write_watermark(spark, state_path, new_mark)
    return report
