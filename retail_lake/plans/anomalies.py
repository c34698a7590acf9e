"""Days on which a store sells far more or far less of a category than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.plans.catalog import catalog_latest_snapshot, curate_catalog
from retail_lake.schemas import GOLD_KEY
from retail_lake.sources.tables import read_table


def sales_anomalies(sales: DataFrame, curated: DataFrame, days: int = 28, deviations: int = 3) -> DataFrame:
    """Days whose units differ from the mean of the ``days`` before by more than
    ``deviations`` standard deviations.

    A series (store and category) runs to the last sale day of the whole table,
    and a day without sales counts as 0, so that a store that stops reporting
    shows as a drop. Series are written out day by day after all sales are summed:
    stores times categories times days. Sums and squares are whole numbers, so a
    series that never changed has a deviation of exactly 0.
    """
    last_day = sales.select(F.max("dt")).scalar()
    sold = sales.where(F.col("store_id").isNotNull()).groupBy(*GOLD_KEY).agg(F.sum("quantity").alias("_units"))
    series = ["store_id", "category"]
    daily = (sold.join(catalog_latest_snapshot(curated, []).select("sku", "category"), "sku", "left")
             .groupBy(*series, "dt").agg(F.sum("_units").alias("_units")))
    idle = daily.groupBy(*series).agg(F.min("dt").alias("_first")).select(
        *series, F.explode(F.sequence("_first", last_day)).alias("dt"))
    filled = daily.unionByName(idle, allowMissingColumns=True).groupBy(*series, "dt").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"))

    before = Window.partitionBy(*series).orderBy("dt").rowsBetween(-days, -1)
    exact = F.col("units").cast("decimal(18,0)")
    total, squares = F.sum(exact).over(before), F.sum((exact * exact).cast("decimal(28,0)")).over(before)
    # Mean and variance, times the number of days and its square.
    rated = filled.select("*", F.count("*").over(before).alias("_days"), total.cast("decimal(19,0)").alias("_sum"),
                          (days * squares - total * total).cast("decimal(38,0)").alias("_spread")).where(F.col("_days") == days)
    off = (days * exact - F.col("_sum")).cast("decimal(19,0)")
    far = (off * off).cast("decimal(38,0)") > deviations ** 2 * F.col("_spread")
    return rated.where(far).select(
        "dt", *series, "units", (F.col("_sum").cast("double") / days).alias(f"mean_{days}d"),
        (F.sqrt(F.col("_spread").cast("double")) / days).alias(f"sd_{days}d"),
        F.when(off > 0, "spike").otherwise("drop").alias("kind"))


def sales_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_anomalies(read_table(spark, data_dir, "store_transactions"),
                           curate_catalog(read_table(spark, data_dir, "product_feed")))
