"""Store stock: reduce restated snapshots to one current row per day, product and
store, and derive low-stock lists, daily stock health, history gaps, days of
cover, unexplained stock changes and the moments at which products sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.ordering import asc, desc
from retail_lake.functions.prices import available, stock_out_flag
from retail_lake.operators.islands import missing_days
from retail_lake.operators.pick import first_per_key
from retail_lake.schemas import GOLD_KEY, INVENTORY
from retail_lake.sources.tables import read_table

INVENTORY_COLUMNS = [f.name for f in INVENTORY.fields]

# The current version of a stock snapshot: latest load, then the higher
# figures; NULLs last.
SNAPSHOT_ORDER = [desc("ingested_at"), desc("stock_on_hand"), desc("stock_reserved")]

LOW_STOCK_THRESHOLD = 10


def reduce_inventory(stock: DataFrame) -> DataFrame:
    """One row per (dt, sku, store_id), NULL keys included: the current
    snapshot. An aggregate, so repeated keys combine before the shuffle."""
    return first_per_key(stock, GOLD_KEY, SNAPSHOT_ORDER).select(*INVENTORY_COLUMNS)


def latest_inventory_snapshot(stock: DataFrame) -> DataFrame:
    """The current snapshot per key plus the number of versions seen."""
    return first_per_key(stock, GOLD_KEY, SNAPSHOT_ORDER, count_as="versions").select(
        *INVENTORY_COLUMNS, "versions")


def low_stock(stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Product-store-days whose available stock is below ``threshold``."""
    inv = reduce_inventory(stock)
    avail = available(F.col("stock_on_hand"), F.col("stock_reserved"))
    return inv.select(
        "dt", "sku", "store_id", "stock_on_hand", "stock_reserved", avail.alias("available")
    ).where(F.col("available") < threshold)


def units_per_key(sales: DataFrame) -> DataFrame:
    """Units sold per (dt, sku, store_id)."""
    return sales.groupBy(*GOLD_KEY).agg(F.sum("quantity").alias("units"))


def inventory_health(stock: DataFrame, sales: DataFrame,
                     threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Daily stock health per store, driven by the reduced inventory.

    Both sides are aggregated on (dt, sku, store_id) before the join, so the
    join needs no further shuffle and a hot SKU is already collapsed.
    """
    inv = reduce_inventory(stock)
    joined = inv.join(units_per_key(sales), GOLD_KEY, "left")
    low = available(F.col("stock_on_hand"), F.col("stock_reserved")) < threshold
    return joined.groupBy("dt", "store_id").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("stock_on_hand").cast("long").alias("on_hand"),
        F.sum("stock_reserved").cast("long").alias("reserved"),
        F.count_if(low).alias("low_stock_skus"),
        F.avg(stock_out_flag(F.col("units"), F.col("stock_on_hand"))).alias("stock_out_rate"),
    )


def inventory_gaps(stock: DataFrame, feed: DataFrame) -> DataFrame:
    """Days missing from each known product-store stock history between its
    first and last snapshot."""
    known = feed.where(F.col("sku").isNotNull()).select("sku").distinct()
    rows = stock.where(F.col("sku").isNotNull()).join(known, "sku", "left_semi")
    return missing_days(rows, ["sku", "store_id"], "dt").select("sku", "store_id", "dt")


def days_of_cover(stock: DataFrame, sales: DataFrame, window_days: int = 7) -> DataFrame:
    """Days of available stock left at the trailing ``window_days`` sales rate.

    Daily units and stock rows are put together, so that one window per
    (sku, store) over the days gives each stock row its trailing sum.
    """
    known = F.col("sku").isNotNull() & F.col("store_id").isNotNull() & F.col("dt").isNotNull()
    daily = sales.where(known).groupBy("sku", "store_id", "dt").agg(F.sum("quantity").alias("_units"))
    inv = reduce_inventory(stock).where(F.col("sku").isNotNull()).withColumn("_stocked", F.lit(True))
    trailing = (Window.partitionBy("sku", "store_id").orderBy(F.unix_date("dt"))
                .rangeBetween(1 - window_days, 0))
    joined = (inv.unionByName(daily, allowMissingColumns=True)
              .withColumn("units_7d", F.sum("_units").over(trailing)).where("_stocked"))
    avail = available(F.col("stock_on_hand"), F.col("stock_reserved"))
    units = F.coalesce(F.col("units_7d"), F.lit(0)).cast("long")
    cover = F.when((units > 0) & avail.isNotNull(), avail / (units / F.lit(float(window_days))))
    return joined.select(
        "dt", "sku", "store_id", avail.alias("available"), units.alias("units_7d"),
        cover.alias("days_of_cover"),
    )


def _first_deliveries(sales: DataFrame) -> DataFrame:
    """Sale lines of a known SKU and store, each message once."""
    return first_per_key(sales, ["transaction_id"], [asc("ingested_at")]).where(
        F.col("sku").isNotNull() & F.col("store_id").isNotNull())


def stock_reconciliation(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock snapshot against the one before it and the sales in between.

    ``opening - units_sold + received - missing = closing``: what sales do not
    explain was received or is missing. Snapshots may be any number of days
    apart: running totals of the daily units are carried to each snapshot, and
    the difference of two totals is what was sold between them. The window holds
    a product and store's days, not its sale lines.
    """
    pair = ["sku", "store_id"]
    taken = reduce_inventory(stock).where(F.col("sku").isNotNull() & F.col("stock_on_hand").isNotNull())
    daily = _first_deliveries(sales).groupBy(*pair, "dt").agg(F.sum("quantity").alias("_units"))
    days = taken.select(*pair, "dt", F.col("stock_on_hand").alias("closing")).unionByName(daily, allowMissingColumns=True)
    upto = Window.partitionBy(*pair).orderBy("dt").rangeBetween(Window.unboundedPreceding, 0)
    totals = days.withColumn("_sold", F.coalesce(F.sum("_units").over(upto), F.lit(0))).where(F.col("closing").isNotNull())
    before = Window.partitionBy(*pair).orderBy("dt")
    pairs = totals.select(
        *pair, "dt", F.lag("dt").over(before).alias("prev_dt"), F.lag("closing").over(before).alias("opening"), "closing",
        (F.col("_sold") - F.lag("_sold").over(before)).cast("long").alias("units_sold")).where(F.col("prev_dt").isNotNull())
    unexplained = F.col("closing").cast("long") - F.col("opening") + F.col("units_sold")
    return pairs.select(
        "*", F.greatest(unexplained, F.lit(0)).cast("long").alias("received"),
        F.greatest(-unexplained, F.lit(0)).cast("long").alias("missing"))


def sell_out_times(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """The moment at which a store sold the last unit it had of a product when
    the day began, and the units sold after it.

    The stock at the start of a day is the snapshot of the day before. Sales at
    the same moment count together, so they are summed before the window.
    """
    opening = reduce_inventory(stock).where(F.col("sku").isNotNull() & (F.col("stock_on_hand") > 0)).select(
        F.date_add("dt", 1).alias("dt"), "sku", "store_id", F.col("stock_on_hand").alias("opening_stock"))
    moments = (_first_deliveries(sales).where(F.col("ts").isNotNull())
               .groupBy(*GOLD_KEY, "ts").agg(F.sum("quantity").alias("_units")))
    upto = Window.partitionBy(*GOLD_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    sold = moments.withColumn("_sold", F.sum("_units").over(upto)).join(opening, GOLD_KEY)
    out = F.col("_sold") >= F.col("opening_stock")
    return sold.groupBy(*GOLD_KEY, "opening_stock").agg(
        F.min(F.when(out, F.col("ts"))).alias("sold_out_at"),
        (F.sum("_units") - F.min_by("_sold", F.when(out, F.col("ts")))).cast("long").alias("units_after"),
    ).where(F.col("sold_out_at").isNotNull())


# -- entry points over a data folder ------------------------------------------------

def latest_inventory_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_inventory_snapshot(read_table(spark, data_dir, "store_stock"))


def low_stock_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_stock(read_table(spark, data_dir, "store_stock"))


def inventory_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_health(read_table(spark, data_dir, "store_stock"),
                            read_table(spark, data_dir, "store_transactions"))


def inventory_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_gaps(read_table(spark, data_dir, "store_stock"),
                          read_table(spark, data_dir, "product_feed"))


def days_of_cover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_of_cover(read_table(spark, data_dir, "store_stock"),
                         read_table(spark, data_dir, "store_transactions"))


def stock_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_reconciliation(read_table(spark, data_dir, "store_stock"),
                                read_table(spark, data_dir, "store_transactions"))


def sell_out_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sell_out_times(read_table(spark, data_dir, "store_stock"),
                          read_table(spark, data_dir, "store_transactions"))
