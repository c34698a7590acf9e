"""Serving KPI table: load staged KPI files by column name, incrementally and
idempotently, merge restated keys, replace day partitions, and inspect what the
serving table holds against what is staged.

Keys are (dt, sku, store_id) with NULL equal to NULL; joins on them use
null-safe equality, which Spark still plans as an equi-join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.ordering import asc, desc
from retail_lake.functions.paths import date_after_marker
from retail_lake.operators.merge import upsert
from retail_lake.operators.pick import first_per_key
from retail_lake.schemas import GOLD_KEY, GOLD_VALUE_COLUMNS, SERVING_KPIS, conform_by_name
from retail_lake.settings import DEFAULT_RUN_TS
from retail_lake.sources.tables import read_table

SERVING_COLUMNS = [f.name for f in SERVING_KPIS.fields]

# Gold columns that break ties left after the documented order; rows still tied
# on all of them are identical, so the pick is deterministic.
TIE_BREAK = [asc(c) for c in ["category", "units_sold", "revenue", "avg_unit_price", "sale_price",
                              "discount_pct", "margin_pct", "stock_on_hand", "stock_reserved",
                              "stock_out_rate"]]

# The newest staged version of a key.
STAGED_ORDER = [desc("ingested_at"), desc("stage_file"), desc("regular_price"),
                asc("product_name")] + TIE_BREAK

# The current served version of a key.
SERVED_ORDER = [desc("ingested_at"), desc("loaded_at"), desc("source_file"),
                desc("regular_price"), asc("product_name")] + TIE_BREAK

DEFAULT_REPLACE_RUN_DATE = _dt.date(2024, 2, 20)


def to_serving(stage: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged rows in the serving schema, matched by name ignoring case:
    ``source_file`` is the staged file, ``loaded_at`` the load time, and a
    ``units_sold`` outside INT range fails the load."""
    rows = stage.withColumn("source_file", F.col("stage_file")).withColumn(
        "loaded_at", F.lit(run_ts).cast("timestamp"))
    return conform_by_name(rows, SERVING_KPIS)


def _key_match(left: DataFrame, right: DataFrame, prefix: str = "") -> Column:
    cond = None
    for k in GOLD_KEY:
        c = left[k].eqNullSafe(right[prefix + k])
        cond = c if cond is None else cond & c
    return cond


def load_gold_to_serving(stage: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every staged row, as appended to the serving table (no deduplication)."""
    return to_serving(stage, run_ts)


def new_stage_rows(stage: DataFrame, facts: DataFrame) -> DataFrame:
    """Staged rows of files whose name the serving table does not hold yet."""
    loaded = facts.select(F.col("source_file").alias("stage_file")).distinct()
    return stage.join(loaded, "stage_file", "left_anti")


def load_new_stage_files(stage: DataFrame, facts: DataFrame,
                         run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows of staged files not loaded yet; loading them twice adds nothing
    because the serving table's ``source_file`` column is the load record."""
    return to_serving(new_stage_rows(stage, facts), run_ts)


def staged_winners(stage: DataFrame) -> DataFrame:
    """The newest staged row per key."""
    return first_per_key(stage, GOLD_KEY, STAGED_ORDER)


def merge_kpi_updates(stage: DataFrame, facts: DataFrame,
                      run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The serving table after upserting the staged rows: served rows of staged
    keys are replaced by the key's newest staged row; others stay as they are.
    Merging the same batch again gives the same table."""
    updates = to_serving(stage, run_ts)
    # The staged file becomes source_file, so the same order picks the newest.
    order = [desc("source_file") if o.column == "stage_file" else o for o in STAGED_ORDER]
    return upsert(facts.select(*SERVING_COLUMNS), updates, GOLD_KEY, order)


def replace_day_partitions(stage: DataFrame, facts: DataFrame,
                           run_date: _dt.date = DEFAULT_REPLACE_RUN_DATE,
                           run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The serving table after overwriting the days of one staged run: served
    rows of those days are replaced by the batch, every other day stays."""
    batch = stage.where(F.col("stage_file").contains(f"run_date={run_date.isoformat()}"))
    days = batch.select("dt").distinct()
    kept = facts.join(days, "dt", "left_anti")
    return kept.select(*SERVING_COLUMNS).unionByName(to_serving(batch, run_ts))


def serving_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Keys loaded more than once, with copy counts and whether the copies
    disagree in any gold column other than ``ingested_at``."""
    values = F.struct(*GOLD_VALUE_COLUMNS)
    return facts.groupBy(*GOLD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("conflicting"),
    ).where(F.col("copies") > 1)


def stage_file_manifest(stage: DataFrame, facts: DataFrame) -> DataFrame:
    """Per staged file: rows, distinct keys, repeats, day range, run date,
    first load stamp and whether the serving table already holds it."""
    per_file = stage.groupBy("stage_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*GOLD_KEY)).alias("keys"),
        F.min("dt").alias("min_dt"), F.max("dt").alias("max_dt"),
        F.min("ingested_at").alias("ingested_at"),
    )
    loaded = facts.select(F.col("source_file").alias("stage_file")).distinct().withColumn("_loaded", F.lit(True))
    joined = per_file.join(loaded, "stage_file", "left")
    return joined.select(
        "stage_file", "rows", "keys", (F.col("rows") - F.col("keys")).alias("repeated_keys"),
        "min_dt", "max_dt", date_after_marker(F.col("stage_file"), "run_date=").alias("run_date"),
        "ingested_at", F.coalesce(F.col("_loaded"), F.lit(False)).alias("loaded"))


def serving_current_kpis(facts: DataFrame) -> DataFrame:
    """One current row per key of the serving table."""
    return first_per_key(facts, GOLD_KEY, SERVED_ORDER).select(*SERVING_COLUMNS)


def stage_serving_diff(stage: DataFrame, facts: DataFrame) -> DataFrame:
    """What merging the staged files would change, key by key: 'insert' for
    keys not served, 'update' when any gold value differs."""
    staged = staged_winners(stage)
    served = serving_current_kpis(facts).select(
        *[F.col(c).alias(f"_s_{c}") for c in GOLD_VALUE_COLUMNS], F.lit(True).alias("_s_hit"))
    joined = staged.join(served, _key_match(staged, served, "_s_"), "left")
    matched = F.coalesce(F.col("_s_hit"), F.lit(False))
    same = F.lit(True)
    for c in GOLD_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    action = F.when(~matched, F.lit("insert")).when(~same, F.lit("update"))
    units = F.col("units_sold").cast("long")
    return joined.select(
        *GOLD_KEY, action.alias("action"),
        F.when(~matched, units).otherwise(units - F.col("_s_units_sold").cast("long")).alias("units_sold_delta"),
        F.when(~matched, F.col("revenue")).otherwise(F.col("revenue") - F.col("_s_revenue")).alias("revenue_delta"),
    ).where(F.col("action").isNotNull())


# -- entry points over a data folder ------------------------------------------------

def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_stage")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_facts")


def load_gold_to_serving_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_gold_to_serving(_stage(spark, data_dir))


def load_new_stage_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_new_stage_files(_stage(spark, data_dir), _facts(spark, data_dir))


def merge_kpi_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_kpi_updates(_stage(spark, data_dir), _facts(spark, data_dir))


def replace_day_partitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_day_partitions(_stage(spark, data_dir), _facts(spark, data_dir))


def serving_duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_duplicate_keys(_facts(spark, data_dir))


def stage_file_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_file_manifest(_stage(spark, data_dir), _facts(spark, data_dir))


def serving_current_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_current_kpis(_facts(spark, data_dir))


def stage_serving_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_serving_diff(_stage(spark, data_dir), _facts(spark, data_dir))
