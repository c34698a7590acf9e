"""Serving-table write jobs: plain append, incremental load of new staged
files, keyed merge and day-partition replacement."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.plans.serving import (
    SERVING_COLUMNS, load_new_stage_files, merge_kpi_updates, replace_day_partitions, to_serving,
)
from retail_lake.schemas import SERVING_KPIS
from retail_lake.settings import new_scratch_dir
from retail_lake.sinks.partitioned import (
    WriteReport, append_rows, create_partitioned_table, overwrite_partitions,
)


def _serving(spark: SparkSession, path: str) -> DataFrame:
    create_partitioned_table(spark, path, SERVING_KPIS)
    return spark.read.schema(SERVING_KPIS).parquet(path)


def load_to_serving_job(stage: DataFrame, serving_path: str, run_ts: _dt.datetime) -> WriteReport:
    """Append every staged row to the serving table, matched by name."""
    return append_rows(to_serving(stage, run_ts), serving_path, SERVING_KPIS)


def unloaded_rows(stage: DataFrame, facts: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The staged rows that the serving table lacks: all rows of new files, and
    of a file whose load was stopped midway those not written yet.

    A file is half loaded when the table holds fewer rows of it than are staged.
    """
    def per_file(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(column).alias("source_file")).agg(F.count("*").alias(name))

    half = (per_file(stage, "stage_file", "staged").join(per_file(facts, "source_file", "served"), "source_file")
            .where("served < staged").select("source_file"))
    values = [c for c in SERVING_COLUMNS if c != "loaded_at"]
    missing = (to_serving(stage, run_ts).join(half, "source_file", "left_semi").select(values)
               .exceptAll(facts.join(half, "source_file", "left_semi").select(values)))
    return load_new_stage_files(stage, facts, run_ts).unionByName(missing.withColumn("loaded_at", F.lit(run_ts)))


def load_new_stage_files_job(spark: SparkSession, stage: DataFrame, serving_path: str,
                             run_ts: _dt.datetime) -> WriteReport:
    """Append the staged rows the serving table does not hold yet.

    The serving table's ``source_file`` column is the durable record of what
    was loaded: a restart after a stopped run completes its files, and a
    second run right after finds nothing new.
    """
    rows = unloaded_rows(stage, _serving(spark, serving_path), run_ts)
    staged = new_scratch_dir(spark, "serving-load")
    rows.write.parquet(staged)  # fixes the file set before the table changes
    return append_rows(spark.read.schema(SERVING_KPIS).parquet(staged), serving_path, SERVING_KPIS)


def _day_contents(rows: DataFrame, name: str) -> DataFrame:
    """Per day, the number of rows and a checksum of their values but the load time."""
    values = [c for c in SERVING_COLUMNS if c != "loaded_at"]
    return rows.groupBy("dt").agg(F.struct(
        F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).alias(name))


def _rewrite_days(spark: SparkSession, result: DataFrame, days: DataFrame,
                  serving_path: str, name: str) -> WriteReport:
    """Replace the given days of the serving table with ``result``'s rows of
    those days, staging them first because they were computed from the
    table being replaced. Days that would only get a new load time stay."""
    staged = new_scratch_dir(spark, name)
    result.join(days, "dt", "left_semi").select(*SERVING_COLUMNS).write.parquet(staged)
    touched = spark.read.schema(SERVING_KPIS).parquet(staged)
    served = _day_contents(_serving(spark, serving_path).join(days, "dt", "left_semi"), "served")
    changed = (_day_contents(touched, "merged").join(served, "dt", "left")
               .where(~F.col("merged").eqNullSafe(F.col("served"))).select("dt"))
    fresh = f"{staged}-changed"
    touched.join(changed, "dt", "left_semi").write.parquet(fresh)
    return overwrite_partitions(spark.read.schema(SERVING_KPIS).parquet(fresh), serving_path, SERVING_KPIS)


def merge_kpi_updates_job(spark: SparkSession, stage: DataFrame, serving_path: str,
                          run_ts: _dt.datetime) -> WriteReport:
    """Upsert staged rows by (dt, sku, store_id), rewriting only the days the
    updates touch; rerunning the same batch leaves the table as it is."""
    facts = _serving(spark, serving_path)
    days = stage.select("dt").distinct()
    merged = merge_kpi_updates(stage, facts.join(days, "dt", "left_semi"), run_ts)
    return _rewrite_days(spark, merged, days, serving_path, "serving-merge")


def replace_day_partitions_job(spark: SparkSession, stage: DataFrame, serving_path: str,
                               run_date: _dt.date, run_ts: _dt.datetime) -> WriteReport:
    """Overwrite the serving days present in one staged run; an empty batch
    leaves the table as it was."""
    facts = _serving(spark, serving_path)
    batch = stage.where(F.col("stage_file").contains(f"run_date={run_date.isoformat()}"))
    days = batch.select("dt").distinct()
    result = replace_day_partitions(stage, facts.join(days, "dt", "left_semi"), run_date, run_ts)
    return _rewrite_days(spark, result, days, serving_path, "serving-replace")
