"""Land fetched API pages as raw JSON lines, one folder per ingest day and
feed, and record every run's paging outcome."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.plans.ingest import MAX_PAGES, RUN_KEY, ingest_run_summary, land_product_feed
from retail_lake.schemas import LANDED_PRODUCTS
from retail_lake.settings import new_scratch_dir
from retail_lake.sinks.partitioned import (
    WriteReport, create_partitioned_table, overwrite_partitions, path_exists,
)


# Record columns stored in the files; dt and feed_id come from the folders.
RAW_RECORD = T.StructType([f for f in LANDED_PRODUCTS.fields if f.name not in ("dt", "feed_id")])


class EmptyLandingError(ValueError):
    """The raw-record writer was given no records."""


def write_landed(records: DataFrame, landing_path: str) -> WriteReport:
    """Write raw records as JSON lines under ``dt=/feed_id=``.

    Only the (day, feed) folders present in the records are replaced, so a
    rerun of a day replaces that feed's records for that day and other days
    stay. Empty input is an error.
    """
    if records.isEmpty():
        raise EmptyLandingError("no product records to land")
    return overwrite_partitions(records, landing_path, LANDED_PRODUCTS,
                                partition_by=("dt", "feed_id"), file_format="json")


def empty_landed_days(pages: DataFrame, records: DataFrame) -> list[tuple]:
    """(run_date, feed_id) pairs of ``pages`` whose latest attempt lands no
    record. One small row per feed and day."""
    landed = records.select(F.col("dt").alias("run_date"), "feed_id").distinct()
    pairs = pages.select("run_date", "feed_id").distinct().join(landed, ["run_date", "feed_id"], "left_anti")
    return [(r.run_date, r.feed_id) for r in pairs.collect()]


def clear_landed(spark: SparkSession, landing_path: str, pairs: list[tuple]) -> None:
    """Replace the landed records of each (day, feed) pair with nothing, as a
    later attempt that keeps no page requires. Uses the writer's overwrite of
    that one partition, like every other partition replacement here."""
    empty = spark.createDataFrame([], RAW_RECORD)
    for day, feed in pairs:
        empty.write.mode("overwrite").json(f"{landing_path}/dt={day.isoformat()}/feed_id={feed}")


@dataclass(frozen=True)
class LandingReport:
    records: int
    runs: int


def store_summaries(summary: DataFrame, runs_path: str) -> None:
    """Replace the stored summaries of the same runs; other runs of those days stay."""
    spark = summary.sparkSession
    create_partitioned_table(spark, runs_path, summary.schema, ("run_date",))
    stored = spark.read.schema(summary.schema).parquet(runs_path).join(summary.select("run_date").distinct(), "run_date", "left_semi")
    staged = new_scratch_dir(spark, "run-summaries")
    stored.join(summary, RUN_KEY, "left_anti").unionByName(summary).write.parquet(staged)
    overwrite_partitions(spark.read.schema(summary.schema).parquet(staged), runs_path, summary.schema, ("run_date",))


def land_pages_job(spark: SparkSession, pages: DataFrame, landing_path: str, runs_path: str,
                   max_pages: int = MAX_PAGES) -> LandingReport:
    """Land the kept pages of each day's latest attempt and store each run's
    summary (pages kept, products, stop reason) in ``runs_path``, in place of an
    earlier one of the same run.

    A run that keeps no page lands nothing and still succeeds; its stop
    reason is recorded, and if it is the latest attempt of its day, records an
    earlier attempt landed for that feed and day are replaced by nothing.
    """
    summary = ingest_run_summary(pages, max_pages).withColumn("recorded_at", F.current_timestamp())
    runs = summary.count()
    store_summaries(summary, runs_path)
    records = land_product_feed(pages, max_pages)
    cleared = [p for p in empty_landed_days(pages, records)
               if path_exists(spark, f"{landing_path}/dt={p[0].isoformat()}/feed_id={p[1]}")]
    clear_landed(spark, landing_path, cleared)
    if records.isEmpty():
        return LandingReport(0, runs)
    return LandingReport(write_landed(records, landing_path).rows, runs)


def read_landed(spark: SparkSession, landing_path: str, start: _dt.date | None = None,
                end: _dt.date | None = None, infer_schema: bool = False) -> DataFrame:
    """Landed raw records with the file each came from as ``source_path``, in
    the shape the catalog curation reads.

    ``start``/``end`` bound the ingest day; the bound applies to the ``dt=``
    folders, so Spark lists and reads only those days. With ``infer_schema``
    the record types are inferred from the files instead of declared (for
    inspecting a feed whose shape changed); the product fields are still cast
    to their declared types.
    """
    reader = spark.read if infer_schema else spark.read.schema(RAW_RECORD)
    raw = reader.json(landing_path)
    if start is not None:
        raw = raw.where(F.col("dt") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("dt") <= F.lit(end))
    fields = {f.name: f.dataType for f in RAW_RECORD.fields}
    return raw.select(
        F.col("_metadata.file_path").alias("source_path"),
        *[(F.col(n) if n in raw.columns else F.lit(None)).cast(fields[n]).alias(n)
          for n in ("sku", "name", "regularPrice", "salePrice", "categoryPath")])
