"""Catalog write jobs: curate landed records into the product table, split
off a quarantine, and fold new days into the versioned product dimension."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.operators.pick import first_per_key
from retail_lake.plans.catalog import (
    DAY_ROW_ORDER, SCD2_VALUES, catalog_day_rows, curate_catalog, landed_file_inventory, split_quarantine, version_changes,
    versions_from_days,
)
from retail_lake.schemas import PRODUCTS
from retail_lake.settings import DEFAULT_RUN_TS, new_scratch_dir
from retail_lake.sinks.partitioned import (
    WriteReport, append_rows, create_partitioned_table, empty_days, overwrite_partitions,
)
from retail_lake.sources.tables import read_table

QUARANTINE = T.StructType(list(PRODUCTS.fields) + [
    T.StructField("failed_rules", T.ArrayType(T.StringType()), True)])

PRODUCT_RUNS = T.StructType(list(PRODUCTS.fields) + [T.StructField("run", T.StringType())])
RUN_FILES = T.StructType([T.StructField("source_path", T.StringType()), T.StructField("run", T.StringType())])
FINISHED_RUNS = T.StructType([T.StructField("run", T.StringType())])

DIMENSION = T.StructType([
    T.StructField("sku", T.LongType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("regular_price", T.DoubleType()),
    T.StructField("sale_price", T.DoubleType()), T.StructField("is_current", T.BooleanType()),
])

# The product row of each SKU and day that the dimension was built from.
LISTED_DAYS = T.StructType([T.StructField("sku", T.LongType()), T.StructField("dt", T.DateType())]
                           + [f for f in DIMENSION.fields if f.name in SCD2_VALUES])


def curate_catalog_job(feed: DataFrame, table_path: str, run_ts: _dt.datetime) -> WriteReport:
    """Curate every landed record and replace the product table's days that
    appear in the output; other days stay. Returns the rows written."""
    return overwrite_partitions(curate_catalog(feed, run_ts), table_path, PRODUCTS)


def curate_with_quarantine_job(feed: DataFrame, table_path: str, quarantine_path: str,
                               run_ts: _dt.datetime) -> tuple[WriteReport, WriteReport]:
    """Write passing rows to the product table and failing rows, with their
    failed rules, to the quarantine table; both by dt.

    A day whose rows now all go to one table is emptied in the other, so that
    after a corrected rerun the two still hold every row once."""
    good, bad = split_quarantine(curate_catalog(feed, run_ts))
    reports = (overwrite_partitions(good, table_path, PRODUCTS),
               overwrite_partitions(bad, quarantine_path, QUARANTINE))
    good_days, bad_days = good.select("dt"), bad.select("dt")
    empty_days(bad_days.subtract(good_days), table_path, PRODUCTS)
    empty_days(good_days.subtract(bad_days), quarantine_path, QUARANTINE)
    return reports


def curate_new_files_job(feed: DataFrame, table_path: str, state_path: str,
                         run_ts: _dt.datetime) -> WriteReport:
    """Curate the records of files that no finished run has curated yet.

    A run first stores the list of its files, then appends their curated rows
    under its own ``run`` partition, and is marked finished last, in one small
    file. What a stopped run left behind is not listed as finished:
    ``read_curated_runs`` leaves it out and the next run curates its files
    anew. Without new files nothing is written.
    """
    spark = feed.sparkSession
    files, finished = f"{state_path}/files", f"{state_path}/finished"
    create_partitioned_table(spark, table_path, PRODUCT_RUNS, ("dt", "run"))
    create_partitioned_table(spark, files, RUN_FILES, ("run",))
    create_partitioned_table(spark, finished, FINISHED_RUNS, ())
    done = (spark.read.schema(RUN_FILES).parquet(files)
            .join(spark.read.schema(FINISHED_RUNS).parquet(finished), "run", "left_semi"))
    new = feed.join(done, feed["source_path"].eqNullSafe(done["source_path"]), "left_anti").select("source_path")
    if new.isEmpty():
        return WriteReport(table_path, 0)
    run = F.lit(f"run-{uuid.uuid4().hex}")
    append_rows(new.distinct().withColumn("run", run), files, RUN_FILES, ("run",))
    mine = spark.read.schema(RUN_FILES).parquet(files).where(F.col("run") == run)
    rows = feed.join(mine, feed["source_path"].eqNullSafe(mine["source_path"]), "left_semi")
    report = append_rows(curate_catalog(rows, run_ts).withColumn("run", run), table_path, PRODUCT_RUNS, ("dt", "run"))
    spark.range(1).select(run.alias("run")).coalesce(1).write.mode("append").parquet(finished)
    return report


def read_curated_runs(spark: SparkSession, table_path: str, state_path: str) -> DataFrame:
    """The product rows of all finished runs."""
    finished = spark.read.schema(FINISHED_RUNS).parquet(f"{state_path}/finished")
    return (spark.read.schema(PRODUCT_RUNS).parquet(table_path).join(finished, "run", "left_semi")
            .select(*PRODUCTS.fieldNames()))


def merge_dimension(spark: SparkSession, curated: DataFrame, dimension_path: str) -> DataFrame:
    """Fold product rows of any days into the stored product dimension and
    return the versions that this removed and added.

    Beside the dimension, ``<dimension_path>_days`` keeps the product row of each
    SKU and day seen so far. A version alone does not tell on which of its days the
    product was listed, so a late day inside it can only be worked in from those
    rows. Every SKU with a new row is rebuilt from them; what arrives in which
    order, or again, makes no difference.

    The dimension is partitioned by ``is_current``. Closed versions are only
    appended, unless a late day changes one. The new rows are stored last: a run
    that stopped before is worked off anew by the next one.
    """
    days_path = f"{dimension_path.rstrip('/')}_days"
    create_partitioned_table(spark, dimension_path, DIMENSION, ("is_current",))
    create_partitioned_table(spark, days_path, LISTED_DAYS, ())
    stored, days = spark.read.schema(DIMENSION).parquet(dimension_path), spark.read.schema(LISTED_DAYS).parquet(days_path)
    staged = new_scratch_dir(spark, "dimension")
    catalog_day_rows(curated).select(*LISTED_DAYS.fieldNames()).subtract(days).write.parquet(f"{staged}/days")
    news = spark.read.schema(LISTED_DAYS).parquet(f"{staged}/days")
    touched = news.select("sku").distinct()
    rows = first_per_key(days.join(touched, "sku", "left_semi").unionByName(news), ["sku", "dt"], DAY_ROW_ORDER)
    changed = version_changes(stored.join(touched, "sku", "left_semi"), versions_from_days(rows))
    changed.write.parquet(f"{staged}/changes")
    changes = spark.read.schema(changed.schema).parquet(f"{staged}/changes")

    for current in (False, True):
        mine = changes.where(F.col("is_current") == current)
        removed, added = mine.where("change = 'removed'"), mine.where("change = 'added'").drop("change")
        if removed.isEmpty():
            append_rows(added, dimension_path, DIMENSION, ("is_current",))
            continue
        kept = stored.where(F.col("is_current") == current).join(removed, ["sku", "valid_from"], "left_anti")
        kept.select(*DIMENSION.fieldNames()).unionByName(added).write.parquet(f"{staged}/{current}")
        rest = spark.read.schema(DIMENSION).parquet(f"{staged}/{current}")
        # Written to the partition itself, so that it can also end up empty.
        rest.drop("is_current").write.mode("overwrite").parquet(f"{dimension_path}/is_current={str(current).lower()}")
    append_rows(news, days_path, LISTED_DAYS, ())
    return changes


def merge_dimension_job(spark: SparkSession, curated: DataFrame, dimension_path: str) -> dict[str, int]:
    """``merge_dimension`` with a report of how many versions it closed and how
    many are open now."""
    closed = merge_dimension(spark, curated, dimension_path).where("change = 'added' and not is_current").count()
    stored = spark.read.schema(DIMENSION).parquet(dimension_path)
    return {"closed_appended": closed, "open_versions": stored.where("is_current").count()}


def late_catalog_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the late product files change in a dimension that was built from all
    other files."""
    feed = read_table(spark, data_dir, "product_feed")
    late = landed_file_inventory(feed).where("late").select("source_path")
    dimension = f"{new_scratch_dir(spark, 'late-files')}/dimension"
    merge_dimension(spark, curate_catalog(feed.join(late, "source_path", "left_anti")), dimension)
    return merge_dimension(spark, curate_catalog(feed.join(late, "source_path", "left_semi")), dimension)


def curate_new_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after two runs: one when half of the landed files
    were there, one with all of them."""
    feed = read_table(spark, data_dir, "product_feed")
    out = new_scratch_dir(spark, "curate-new-files")
    early = feed.where(F.xxhash64("source_path") % 2 == 0)
    for landed in (early, feed):
        curate_new_files_job(landed, f"{out}/products", f"{out}/state", DEFAULT_RUN_TS)
    return read_curated_runs(spark, f"{out}/products", f"{out}/state")
