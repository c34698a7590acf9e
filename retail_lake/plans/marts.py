"""Dashboard feed tables built on the KPI mart: product ranking, store trends,
category views, the store-day scorecard, weekly growth and stock-out streaks.

Every mart aggregates the KPI mart (already one row per day, product and store)
before any window, so windows run over at most one row per SKU or per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.timeparts import monday_of
from retail_lake.operators.islands import day_runs
from retail_lake.functions.prices import available
from retail_lake.plans.inventory import LOW_STOCK_THRESHOLD, reduce_inventory
from retail_lake.plans.kpis import gold_kpis
from retail_lake.plans.catalog import curate_catalog
from retail_lake.sources.tables import read_table


def product_performance(gold: DataFrame, k: int | None = None) -> DataFrame:
    """Per SKU over all days: units, revenue and rank by revenue within its
    category (ties by lower SKU, NULL revenue last); top ``k`` per category
    when given."""
    per_sku = gold.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.min("product_name").alias("product_name"),
        F.min("category").alias("category"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("sku").asc())
    ranked = per_sku.withColumn("category_rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("category_rank") <= k)
    return ranked.select("sku", "product_name", "category", "units", "revenue", "category_rank")


def sales_trends(gold: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per store and its trailing ``days``-day revenue over
    calendar days (days without rows add nothing)."""
    per_day = (gold.where(F.col("store_id").isNotNull()).groupBy("store_id", "dt")
               .agg(F.sum("revenue").alias("revenue")))
    w = (Window.partitionBy("store_id").orderBy(F.unix_date(F.col("dt")))
         .rangeBetween(-(days - 1), 0))
    return per_day.select("store_id", "dt", "revenue", F.sum("revenue").over(w).alias("revenue_7d"))


def category_insights(gold: DataFrame) -> DataFrame:
    """Per category: SKUs sold, units, revenue and share of total revenue."""
    per_cat = gold.groupBy("category").agg(
        F.count_distinct("sku").alias("skus"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    # The per-category result has one row per category, so the grand total is
    # a window over that small result; the KPI mart itself is computed once.
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue") / total)
    return per_cat.select("category", "skus", "units", "revenue", share.alias("revenue_share"))


def category_daily_sales(gold: DataFrame) -> DataFrame:
    """Daily SKUs, stores, units and revenue per category."""
    return gold.groupBy("dt", "category").agg(
        F.count_distinct("sku").alias("skus"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def margin_by_category(gold: DataFrame) -> DataFrame:
    """Per category: revenue against list value and the margin percentage."""
    per_cat = (gold.where(F.col("regular_price").isNotNull() & F.col("revenue").isNotNull())
               .groupBy("category")
               .agg(F.sum("revenue").alias("revenue"),
                    F.sum(F.col("regular_price") * F.col("units_sold")).alias("list_value")))
    margin = F.when(F.col("revenue") > 0,
                    (F.col("revenue") - F.col("list_value")) / F.col("revenue") * 100).otherwise(F.lit(0.0))
    return per_cat.select("category", "revenue", "list_value", margin.alias("margin_pct"))


def stock_counts(stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Per (dt, store_id) of the current stock snapshots: SKUs stocked and
    SKUs below the low-stock threshold (the stock side of the scorecard)."""
    inv = reduce_inventory(stock)
    low = available(F.col("stock_on_hand"), F.col("stock_reserved")) < threshold
    return inv.groupBy("dt", "store_id").agg(
        F.count(F.lit(1)).alias("skus"), F.count_if(low).alias("low_stock_skus"))


def store_day_scorecard(gold: DataFrame, health: DataFrame) -> DataFrame:
    """One row per store and day with sales from the mart and stock health
    from the reduced inventory; a side without rows gives zero counts.
    ``health`` needs ``dt, store_id, skus, low_stock_skus`` per store-day, as
    ``stock_counts`` or ``inventory_health`` give."""
    sold = (gold.where(F.col("store_id").isNotNull()).groupBy("dt", "store_id")
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("units_sold").cast("long").alias("units_sold"),
                 F.count_distinct("sku").alias("skus_sold"),
                 F.count_if(F.col("stock_out_rate") == 1.0).alias("stock_outs")))
    stocked = health.where(F.col("store_id").isNotNull()).select(
        "dt", "store_id", F.col("skus").alias("skus_stocked"), "low_stock_skus")
    both = sold.join(stocked, ["dt", "store_id"], "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        "dt", "store_id", "revenue",
        F.coalesce("units_sold", zero).alias("units_sold"),
        F.coalesce("skus_sold", zero).alias("skus_sold"),
        F.coalesce("stock_outs", zero).alias("stock_outs"),
        F.coalesce("skus_stocked", zero).alias("skus_stocked"),
        F.coalesce("low_stock_skus", zero).alias("low_stock_skus"),
    )


def weekly_category_growth(gold: DataFrame) -> DataFrame:
    """Weekly revenue per category (weeks start on Monday) and its change
    against the previous week."""
    weekly = (gold.groupBy(monday_of(F.col("dt")).alias("week"), "category")
              .agg(F.sum("revenue").alias("revenue")))
    by_week = Window.partitionBy("category").orderBy("week")
    follows = F.lag("week").over(by_week) == F.date_sub("week", 7)
    weekly = weekly.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(by_week)))
    growth = F.when(F.col("prev_revenue") > 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100)
    return weekly.select("week", "category", "revenue", "prev_revenue", growth.alias("growth_pct"))


def stock_out_streaks(gold: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a product sold more than its store
    had in stock."""
    outs = gold.where(F.col("sku").isNotNull() & F.col("store_id").isNotNull()
                      & (F.col("stock_out_rate") == 1.0))
    return day_runs(outs, ["sku", "store_id"], "dt").select(
        "sku", "store_id", F.col("run_start").alias("streak_start"),
        F.col("run_end").alias("streak_end"), "days")


# -- entry points over a data folder ------------------------------------------------

def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_kpis(read_table(spark, data_dir, "store_transactions"),
                     curate_catalog(read_table(spark, data_dir, "product_feed")),
                     read_table(spark, data_dir, "store_stock"))


def product_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance(_gold(spark, data_dir))


def sales_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trends(_gold(spark, data_dir))


def category_insights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_insights(_gold(spark, data_dir))


def category_daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_daily_sales(_gold(spark, data_dir))


def margin_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin_by_category(_gold(spark, data_dir))


def store_day_scorecard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_day_scorecard(_gold(spark, data_dir), stock_counts(read_table(spark, data_dir, "store_stock")))


def weekly_category_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_category_growth(_gold(spark, data_dir))


def stock_out_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_out_streaks(_gold(spark, data_dir))
