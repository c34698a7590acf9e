"""Promotions of a product, and what they did to its sales.

A catalog row holds from its day until the product's next one. Days in a row
whose price is below the regular one, at the same two prices, are one promotion.
The work is done on those periods and on a row per product and sale day; days
without sales are counted, not written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.plans.catalog import catalog_day_rows, curate_catalog
from retail_lake.sources.tables import read_table


def price_periods(curated: DataFrame, last_day: F.Column) -> DataFrame:
    """``sku, start_dt, end_dt, regular_price, sale_price, promoted``: the longest
    stretches of days with the same two prices in effect, up to ``last_day``."""
    listed = catalog_day_rows(curated).where(F.col("dt") <= last_day)
    order = Window.partitionBy("sku").orderBy("dt")
    prices = F.struct("regular_price", "sale_price")
    changed = listed.withColumn("_prices", prices).withColumn("_before", F.lag("_prices").over(order)).where(
        F.col("_before").isNull() | ~F.col("_prices").eqNullSafe(F.col("_before")))
    return changed.select(
        "sku", F.col("dt").alias("start_dt"), F.coalesce(F.date_sub(F.lead("dt").over(order), 1), last_day).alias("end_dt"),
        "regular_price", "sale_price", F.coalesce(F.col("sale_price") < F.col("regular_price"), F.lit(False)).alias("promoted"))


def promotion_uplift(sales: DataFrame, curated: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Daily units of each promotion against those of the ``baseline_days`` before it.

    Only days with a price in effect and without a promotion count for the
    baseline; it is NULL when there is none. Sale days are tagged with the period
    they fall into by a window over both, which holds a product's days.
    """
    last_day = sales.select(F.max("dt")).scalar()
    periods = price_periods(curated, last_day)
    # A period is a day long at least, so no more of them than days can matter.
    recent = Window.partitionBy("sku").orderBy("start_dt").rowsBetween(-baseline_days, -1)
    usual = F.collect_list(F.when(~F.col("promoted"), F.struct("start_dt", "end_dt"))).over(recent)
    first, last = F.date_sub("start_dt", baseline_days), F.date_sub("start_dt", 1)
    covered = F.aggregate("_usual", F.lit(0), lambda n, p: n + F.greatest(F.lit(0), F.date_diff(
        F.least(p["end_dt"], last), F.greatest(p["start_dt"], first)) + 1))
    periods = periods.withColumn("_usual", usual).withColumn("_usual_days", covered).drop("_usual")

    daily = sales.where(F.col("sku").isNotNull()).groupBy("sku", "dt").agg(
        F.sum("quantity").alias("_units"), F.sum("total_price").alias("_revenue"))
    columns = [c for c in periods.columns if c != "sku"]
    days = (periods.select("sku", F.col("start_dt").alias("dt"), F.struct(*columns).alias("_period"))
            .unionByName(daily, allowMissingColumns=True).withColumn("_starts", F.col("_period").isNotNull()))
    upto = Window.partitionBy("sku").orderBy("dt", F.desc("_starts")).rowsBetween(Window.unboundedPreceding, 0)
    tagged = days.withColumn("_period", F.last("_period", ignorenulls=True).over(upto)).where(F.col("_period").isNotNull())
    before = Window.partitionBy("sku").orderBy(F.unix_date("dt")).rangeBetween(-baseline_days, -1)
    usual_units = F.sum(F.when(~F.col("_period.promoted"), F.col("_units"))).over(before)
    per_period = (tagged.withColumn("_before", F.when(F.col("_starts"), F.coalesce(usual_units, F.lit(0))))
                  .where("_period.promoted").groupBy("sku", "_period").agg(
                      F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
                      F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"), F.max("_before").alias("_before")))
    result = per_period.select("sku", "_period.*", "units", "revenue", "_before").withColumn(
        "days", F.date_diff("end_dt", "start_dt") + 1).withColumn(
        "baseline", F.when(F.col("_usual_days") > 0, F.col("_before") / F.col("_usual_days")))
    uplift = (F.col("units") / F.col("days") - F.col("baseline")) / F.col("baseline") * 100
    return result.select("sku", "start_dt", "end_dt", "days", "regular_price", "sale_price", "units", "revenue", "baseline",
                         F.when(F.col("baseline") > 0, uplift).alias("uplift_pct"))


def promotion_uplift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_uplift(read_table(spark, data_dir, "store_transactions"),
                            curate_catalog(read_table(spark, data_dir, "product_feed")))
