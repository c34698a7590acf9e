"""The whole daily run for one date, without a scheduler.

1. land the day's fetched pages as raw JSON lines (paging stop rules applied);
2. curate the day's landed and delivered records into the product table;
3. build the day's KPI rows;
4. check them with the KPI rule suite;
5. merge them into the serving table by (dt, sku, store_id).

Stages run one after the other and touch no other day; rerunning a date
replaces its own rows. The run returns one report row per stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.paths import date_from_segment
from retail_lake.jobs.ingest import land_pages_job, read_landed
from retail_lake.jobs.kpis import write_gold_gated
from retail_lake.jobs.serving import merge_kpi_updates_job
from retail_lake.plans.catalog import curate_catalog
from retail_lake.plans.kpis import gold_kpis
from retail_lake.schemas import GOLD_KPIS, PRODUCTS, SERVING_KPIS
from retail_lake.settings import DEFAULT_RUN_TS, new_scratch_dir
from retail_lake.sinks.partitioned import (
    append_rows, create_partitioned_table, empty_days, overwrite_partitions, path_exists, table_exists,
)
from retail_lake.sources.tables import read_table

PRODUCT_FILES = T.StructType([T.StructField("source_path", T.StringType())])
REPORT = ("step int, stage string, rows bigint, units bigint, revenue double, failed_rules array<string>, "
          "replaced bigint")


def curate_changed_days(spark: SparkSession, curated: DataFrame, product_feed: DataFrame, run_date: _dt.date,
                        products_path: str, files_path: str) -> None:
    """Rewrite the product rows of ``run_date`` and of every day for which a file
    has been delivered since the last run, whatever day that file is for.

    The files are listed in ``files_path`` after the rows are written, so a run
    that stopped in between is made up for by the next one.
    """
    create_partitioned_table(spark, products_path, PRODUCTS)
    create_partitioned_table(spark, files_path, PRODUCT_FILES, ())
    new = new_scratch_dir(spark, "new-files")
    (product_feed.select("source_path").distinct()
     .join(spark.read.schema(PRODUCT_FILES).parquet(files_path), "source_path", "left_anti").write.parquet(new))
    files = spark.read.schema(PRODUCT_FILES).parquet(new)
    days = files.select(date_from_segment(F.col("source_path")).alias("day")).union(
        spark.range(1).select(F.lit(run_date))).distinct()
    overwrite_partitions(curated.join(days, F.col("dt").eqNullSafe(F.col("day")), "left_semi"), products_path, PRODUCTS)
    append_rows(files, files_path, PRODUCT_FILES, ())


def daily_store_ops_run(spark: SparkSession, pages: DataFrame, product_feed: DataFrame,
                        sales: DataFrame, stock: DataFrame, warehouse: str,
                        run_date: _dt.date, run_ts: _dt.datetime,
                        serving_seed: DataFrame | None = None,
                        fail_on_error: bool = False) -> DataFrame:
    """Run every stage for ``run_date`` against the tables under ``warehouse``
    and return the stage report.

    ``serving_seed`` initialises the serving table the first time it is used.
    Failing rules are reported and stored with the run; with ``fail_on_error``
    they end it in an error that names them, before any KPI is written.
    """
    paths = {n: f"{warehouse}/{n}" for n in
             ("landing", "feed_runs", "products", "product_files", "gold_kpis", "gold_checks", "serving")}
    of_day = F.col("dt") == F.lit(run_date)

    landed = land_pages_job(spark, pages.where(F.col("run_date") == F.lit(run_date)),
                            paths["landing"], paths["feed_runs"])

    feed = product_feed
    if path_exists(spark, paths["landing"]):
        feed = feed.unionByName(read_landed(spark, paths["landing"]))
    curate_changed_days(spark, curate_catalog(feed, run_ts), product_feed, run_date, paths["products"], paths["product_files"])
    curated = spark.read.schema(PRODUCTS).parquet(paths["products"])

    gold = gold_kpis(sales.where(of_day), curated, stock.where(of_day), run_ts)
    gated = write_gold_gated(gold, paths["gold_kpis"], paths["gold_checks"], fail_on_error)
    if not gated.report.rows:  # a day without KPIs any more must not keep its old ones
        empty_days(spark.range(1).select(F.lit(run_date).alias("dt")), paths["gold_kpis"], GOLD_KPIS)
    failed = [r["rule"] for r in gated.rule_results if not r["success"]]

    if serving_seed is not None and not table_exists(spark, paths["serving"]):
        overwrite_partitions(serving_seed, paths["serving"], SERVING_KPIS)
    create_partitioned_table(spark, paths["serving"], SERVING_KPIS)
    rows = spark.read.schema(GOLD_KPIS).parquet(paths["gold_kpis"]).where(of_day)
    total = rows.agg(F.count("*").alias("rows"), F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue")).first()
    served = spark.read.schema(SERVING_KPIS).parquet(paths["serving"]).where(of_day)
    new = rows.select(F.col("sku").alias("new_sku"), F.col("store_id").alias("new_store"))
    replaced = served.join(new, F.col("sku").eqNullSafe(F.col("new_sku"))
                           & F.col("store_id").eqNullSafe(F.col("new_store")), "left_semi").count()
    merge_kpi_updates_job(spark, rows.withColumn("stage_file", F.lit(f"{paths['gold_kpis']}/run_date={run_date}")),
                          paths["serving"], run_ts)

    return spark.createDataFrame([
        (1, "land", landed.records, None, None, None, None),
        (2, "curate", curated.where(of_day).count(), None, None, None, None),
        (3, "gold_kpis", *total, None, None),
        (4, "quality_gate", *total, failed, None),
        (5, "load_serving", *total, None, replaced),
    ], REPORT)


def daily_store_ops_run_query(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                              run_date: _dt.date | None = None, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                              fail_on_error: bool = False) -> DataFrame:
    """The daily run over the tables of a folder: by default for the latest
    fetched day, in a fresh warehouse under the shared scratch root."""
    pages = read_table(spark, data_dir, "feed_pages")
    return daily_store_ops_run(
        spark, pages, read_table(spark, data_dir, "product_feed"),
        read_table(spark, data_dir, "store_transactions"), read_table(spark, data_dir, "store_stock"),
        warehouse or new_scratch_dir(spark, "daily-run"),
        run_date or pages.agg(F.max("run_date")).first()[0], run_ts,
        serving_seed=read_table(spark, data_dir, "kpi_facts"), fail_on_error=fail_on_error)
