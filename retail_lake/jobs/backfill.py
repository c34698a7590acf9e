"""Rebuild the KPIs of past days after late or corrected input, and replace
those days in the serving table."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.plans.catalog import curate_catalog
from retail_lake.plans.kpis import gold_kpis
from retail_lake.plans.quality import validate_gold
from retail_lake.schemas import GOLD_KPIS, SERVING_KPIS
from retail_lake.settings import DEFAULT_RUN_TS, new_scratch_dir
from retail_lake.sinks.partitioned import (
    WriteReport, append_rows, create_partitioned_table, empty_days, overwrite_partitions,
)
from retail_lake.sources.tables import read_table

PLANNED_DAYS = T.StructType([T.StructField("run", T.StringType()), T.StructField("dt", T.DateType())])
FINISHED_RUNS = T.StructType([T.StructField("run", T.StringType())])
START, END = _dt.date(2024, 2, 1), _dt.date(2024, 2, 15)


def unfinished_days(spark: SparkSession, state_path: str) -> DataFrame:
    """Days that a run planned to replace and never reported as done."""
    create_partitioned_table(spark, f"{state_path}/planned", PLANNED_DAYS, ())
    create_partitioned_table(spark, f"{state_path}/finished", FINISHED_RUNS, ())
    return (spark.read.schema(PLANNED_DAYS).parquet(f"{state_path}/planned")
            .join(spark.read.schema(FINISHED_RUNS).parquet(f"{state_path}/finished"), "run", "left_anti").select("dt").distinct())


def backfill_serving_days_job(spark: SparkSession, sales: DataFrame, curated: DataFrame, stock: DataFrame,
                              serving_path: str, state_path: str, start: _dt.date, end: _dt.date,
                              run_ts: _dt.datetime) -> WriteReport:
    """Replace each day from ``start`` to ``end`` that has KPI rows by those rows.

    Days without sales and days outside the range stay as they are. The days are
    written down before the serving table is touched, and the run is marked
    finished after it. Days of a run that stopped between the two may be half
    written: the next run rebuilds them too, whatever its own range. Rule results
    of the rebuilt days are stored under ``<state_path>/checks``, a batch per run.
    """
    stopped = unfinished_days(spark, state_path)
    wanted = [F.col("dt").between(F.lit(start), F.lit(end)), F.col("dt").isin([r.dt for r in stopped.collect()])]
    in_range = wanted[0] | wanted[1]
    name = f"backfill/{start}_{end}/{run_ts:%Y%m%dT%H%M%S}"
    run = f"backfill-{uuid.uuid4().hex[:12]}"
    staged = new_scratch_dir(spark, run)
    gold_kpis(sales.where(in_range), curated, stock.where(in_range), run_ts).write.parquet(staged)
    rows = spark.read.schema(GOLD_KPIS).parquet(staged)
    validate_gold(rows, batch_column=None, batch_id=run).coalesce(1).write.mode("append").parquet(f"{state_path}/checks")

    create_partitioned_table(spark, serving_path, SERVING_KPIS)
    days = rows.select("dt").distinct()
    append_rows(days.withColumn("run", F.lit(run)), f"{state_path}/planned", PLANNED_DAYS, ())
    report = overwrite_partitions(rows.withColumns({"source_file": F.lit(name), "loaded_at": F.lit(run_ts)}), serving_path, SERVING_KPIS)
    empty_days(stopped.join(days, "dt", "left_anti"), serving_path, SERVING_KPIS)  # all their sales are gone since
    done = spark.read.schema(PLANNED_DAYS).parquet(f"{state_path}/planned").select("run").distinct()
    done.coalesce(1).write.mode("append").parquet(f"{state_path}/finished")
    return report


def backfill_serving_days_query(spark: SparkSession, data_dir: str, start: _dt.date = START, end: _dt.date = END,
                                run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The serving table, filled with the given KPI facts, after its days from
    ``start`` to ``end`` were rebuilt."""
    path = new_scratch_dir(spark, "backfill")
    overwrite_partitions(read_table(spark, data_dir, "kpi_facts"), f"{path}/serving", SERVING_KPIS)
    backfill_serving_days_job(
        spark, read_table(spark, data_dir, "store_transactions"), curate_catalog(read_table(spark, data_dir, "product_feed")),
        read_table(spark, data_dir, "store_stock"), f"{path}/serving", f"{path}/state", start, end, run_ts)
    return spark.read.schema(SERVING_KPIS).parquet(f"{path}/serving").select(*SERVING_KPIS.fieldNames())
