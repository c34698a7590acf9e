"""Reproducible stock and sales tables generated from the catalog, on executors.

Every draw is a seeded hash of the row's own keys (see
``retail_lake.functions.hashing``), so reruns give equal rows whatever the
partitioning. The day x store grid is produced with generators (``explode`` of
a ``sequence``) on each SKU row, not a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.hashing import draw, hash_u32, uuid_shaped
from retail_lake.plans.catalog import curate_catalog
from retail_lake.schemas import INVENTORY, SALES, conform
from retail_lake.settings import DEFAULT_RUN_TS
from retail_lake.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2024, 2, 29)
DEFAULT_DAYS = 30
DEFAULT_STORES = 5
DEFAULT_SEED = 42
DEFAULT_PER_DAY = 500

# Trading hours of generated sales: 09:00:00 to 21:59:59 UTC.
OPEN_SECOND = 9 * 3600
TRADING_SECONDS = 13 * 3600

# The sampling pool is numbered in buckets given by the first three hex digits
# of md5(sku): 4,096 buckets, so no single task sorts the whole pool.
POOL_BUCKET_DIGITS = 3


def date_spine(as_of: _dt.date, days: int) -> F.Column:
    """Array of the ``days`` dates ending at ``as_of``."""
    end = F.lit(as_of)
    return F.sequence(F.date_sub(end, days - 1), end)


def generate_inventory(curated: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                       days: int = DEFAULT_DAYS, stores: int = DEFAULT_STORES,
                       seed: int = DEFAULT_SEED,
                       run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One stock row per (dt, sku, store_id) over the last ``days`` days for
    every distinct catalog SKU: on hand in 5..50, reserved in
    0..floor(on hand / 3)."""
    skus = curated.where(F.col("sku").isNotNull()).select("sku").distinct()
    grid = skus.select(
        "sku",
        F.explode(date_spine(as_of, days)).alias("dt"),
    ).select("sku", "dt", F.explode(F.sequence(F.lit(1), F.lit(stores))).alias("store_id"))
    keys = (F.date_format("dt", "yyyy-MM-dd"), F.col("sku"), F.col("store_id"))
    on_hand = (F.lit(5) + F.pmod(hash_u32(seed, "on_hand", *keys), F.lit(46))).cast("int")
    with_hand = grid.withColumn("stock_on_hand", on_hand)
    reserved = F.pmod(hash_u32(seed, "reserved", *keys),
                      F.floor(F.col("stock_on_hand") / 3) + 1).cast("int")
    rows = with_hand.select(
        "sku", "store_id", "stock_on_hand", reserved.alias("stock_reserved"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"), "dt")
    return conform(rows, INVENTORY)


def indexed_pool(curated: DataFrame) -> DataFrame:
    """Distinct non-NULL (sku, sale_price) pairs numbered densely from 0, in
    the order (md5 bucket of the SKU, sku, sale_price).

    A global ``row_number`` would run in one task. Instead pairs are bucketed
    by the first hex digits of ``md5(sku)``, numbered within each bucket, and
    shifted by the sizes of the earlier buckets (one small aggregate of at most
    4,096 rows). The numbering depends only on the data, never on partitioning.
    """
    pairs = (curated.where(F.col("sku").isNotNull() & F.col("sale_price").isNotNull())
             .select("sku", "sale_price").distinct()
             .withColumn("_bucket", F.conv(F.substring(F.md5(F.col("sku").cast("string")), 1,
                                                       POOL_BUCKET_DIGITS), 16, 10).cast("int")))
    sizes = pairs.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = pairs.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("sku", "sale_price")))
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn") - 1).alias("pool_index"),
        "sku", "sale_price")


class EmptyPoolError(ValueError):
    """No (sku, sale_price) pair to draw sales from."""


def generate_sales(curated: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                   days: int = DEFAULT_DAYS, per_day: int = DEFAULT_PER_DAY,
                   seed: int = DEFAULT_SEED, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                   stores: int = DEFAULT_STORES) -> DataFrame:
    """Exactly ``per_day`` sale lines per day, each a catalog (sku, sale_price)
    pair drawn uniformly with replacement, with quantity 1..5, a store, a sale
    time within trading hours and a UUID-shaped id. Draws depend on seed, day
    and line number only.
    """
    pool = indexed_pool(curated)
    size = pool.count()
    if size == 0:
        raise EmptyPoolError("no catalog (sku, sale_price) pair to draw sales from")
    spark = curated.sparkSession
    lines = spark.range(days * per_day).select(
        F.date_sub(F.lit(as_of), (F.col("id") / per_day).cast("int")).alias("dt"),
        (F.col("id") % per_day).alias("seq"))
    keys = (F.date_format("dt", "yyyy-MM-dd"), F.col("seq"))
    drawn = lines.select(
        "dt", "seq",
        draw(0, size - 1, seed, "pick", *keys).alias("pool_index"),
        draw(1, 5, seed, "quantity", *keys).cast("int").alias("quantity"),
        draw(1, stores, seed, "store", *keys).cast("int").alias("store_id"),
        draw(0, TRADING_SECONDS - 1, seed, "second", *keys).alias("_second"),
        uuid_shaped(seed, "transaction", *keys).alias("transaction_id"),
    )
    joined = drawn.join(pool, "pool_index")
    ts = F.timestamp_seconds(F.unix_date("dt").cast("long") * 86400 + OPEN_SECOND + F.col("_second"))
    rows = joined.select(
        "transaction_id", "sku", "store_id", "quantity",
        F.col("sale_price").alias("unit_price"),
        (F.col("sale_price") * F.col("quantity")).alias("total_price"),
        ts.alias("ts"), F.lit(run_ts).cast("timestamp").alias("ingested_at"), "dt")
    return conform(rows, SALES)


# -- entry points over a data folder ------------------------------------------------

def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_catalog(read_table(spark, data_dir, "product_feed"))


def generate_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate_inventory(_curated(spark, data_dir))


def generate_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate_sales(_curated(spark, data_dir))
