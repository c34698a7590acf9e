"""Sale lines: daily store KPIs, late arrivals, hourly profile, first-delivery
deduplication, orphan lines, price audits against the catalog, discount bands
and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.ordering import asc
from retail_lake.functions.timeparts import hours_between, utc_hour, utc_midnight
from retail_lake.operators.asof import asof_by_day
from retail_lake.operators.pick import first_per_key
from retail_lake.plans.catalog import catalog_day_rows, curate_catalog
from retail_lake.schemas import SALES
from retail_lake.sources.tables import read_table

SALES_COLUMNS = [f.name for f in SALES.fields]


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Per (dt, store_id): distinct transactions, lines, units and revenue."""
    return sales.groupBy("dt", "store_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


def late_sales_report(sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per sale day: rows, rows that arrived on or after 00:00 UTC
    ``late_after_days`` days after the sale day, what they carried, and the
    longest delay."""
    late = F.col("ingested_at") >= utc_midnight(F.col("dt"), late_after_days)
    return sales.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0)).cast("long").alias("late_units"),
        F.coalesce(F.sum(F.when(late, F.col("total_price"))), F.lit(0.0)).alias("late_revenue"),
        F.max(hours_between(F.col("ingested_at"), F.col("ts"))).alias("max_delay_hours"),
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue and active days per store and UTC hour of day."""
    return (sales.where(F.col("ts").isNotNull())
            .groupBy("store_id", utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("total_price").alias("revenue"),
                 F.count_distinct("dt").alias("days")))


def dedupe_transactions(sales: DataFrame) -> DataFrame:
    """First delivery of every sale message plus its delivery count."""
    return first_per_key(sales, ["transaction_id"], [asc("ingested_at")], count_as="deliveries") \
        .select(*SALES_COLUMNS, "deliveries")


def orphan_sales(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Per day, sale lines with a missing SKU or one no product record has.

    Lines are first summed per (dt, sku), so the catalog lookup joins one row
    per SKU and day instead of every line, and a best-selling SKU adds no skew.
    """
    per_sku = sales.groupBy("dt", "sku").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"),
        F.sum("total_price").alias("_revenue"))
    known = feed.where(F.col("sku").isNotNull()).select("sku").distinct().withColumn("_known", F.lit(True))
    tagged = per_sku.join(known, "sku", "left")
    null_sku = F.col("sku").isNull()
    unknown = F.col("sku").isNotNull() & F.col("_known").isNull()
    orphan = null_sku | unknown
    return tagged.groupBy("dt").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(null_sku, F.col("_rows"))), F.lit(0)).cast("long").alias("null_sku_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_rows"))), F.lit(0)).cast("long").alias("unknown_sku_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_units"))), F.lit(0)).cast("long").alias("orphan_units"),
        F.coalesce(F.sum(F.when(orphan, F.col("_revenue"))), F.lit(0.0)).alias("orphan_revenue"),
    )


def _catalog_in_effect(curated: DataFrame, *columns: str) -> DataFrame:
    return catalog_day_rows(curated).select("sku", F.col("dt").alias("catalog_dt"), *columns)


def price_audit(sales: DataFrame, curated: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Sale lines whose unit price differs by more than ``tolerance`` from the
    catalog sale price in effect on the sale day."""
    lines = sales.where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull())
    catalog = _catalog_in_effect(curated, F.col("sale_price").alias("catalog_sale_price"))
    joined = asof_by_day(lines, catalog, "sku", "dt", "catalog_dt")
    diff = F.col("unit_price") - F.col("catalog_sale_price")
    return joined.where(F.col("catalog_sale_price").isNotNull() & (F.abs(diff) > tolerance)).select(
        "transaction_id", "dt", "sku", "store_id", "unit_price", "catalog_dt",
        "catalog_sale_price", diff.alias("diff"))


def discount_band(discount: F.Column) -> F.Column:
    """Band of a discount percentage."""
    return (F.when(discount.isNull(), F.lit("unknown"))
            .when(discount <= 0, F.lit("none"))
            .when(discount <= 10, F.lit("up_to_10"))
            .when(discount <= 20, F.lit("10_to_20"))
            .otherwise(F.lit("over_20")))


def discount_impact(sales: DataFrame, curated: DataFrame) -> DataFrame:
    """Lines, units and revenue per category and discount band, using the
    catalog row in effect on each sale day.

    Lines are summed per (sku, dt) before the as-of lookup: the lookup only
    depends on those two values, so the join sees one row per SKU and day.
    """
    per_day = (sales.where(F.col("sku").isNotNull()).groupBy("sku", "dt")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                    F.sum("total_price").alias("_revenue")))
    catalog = _catalog_in_effect(curated, "category", "discount_pct")
    joined = asof_by_day(per_day, catalog, "sku", "dt", "catalog_dt")
    return (joined.groupBy("category", discount_band(F.col("discount_pct")).alias("band"))
            .agg(F.sum("_lines").cast("long").alias("lines"),
                 F.sum("_units").cast("long").alias("units"),
                 F.sum("_revenue").alias("revenue")))


def approx_distinct_skus_sold(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct SKUs sold per (dt, store_id) with an HLL sketch.

    The sketch counts exactly while it holds few values and merges across
    partitions, so large groups combine map-side.
    """
    return sales.groupBy("dt", "store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sku", lg_config_k)).alias("skus"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_top_skus(sales: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` SKUs by units sold over the whole period.

    Units per SKU are an aggregate (combined map-side), and the top ``k`` is a
    distributed take-ordered: each task keeps its best ``k`` and only those are
    merged, so the result is exact at the cost of an approximate one.
    """
    per_sku = (sales.where(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.sum("quantity").cast("long").alias("units")))
    top = per_sku.orderBy(F.col("units").desc(), F.col("sku").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("sku").asc())).cast("int").alias("rank"),
        "sku", "units")


def approx_ticket_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile line value per store."""
    q = F.percentile_approx("total_price", [0.5, 0.95], accuracy)
    return (sales.where(F.col("total_price").isNotNull()).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("store_id", "n", F.col("_q")[0].alias("p50_total_price"),
                    F.col("_q")[1].alias("p95_total_price")))


# -- entry points over a data folder ------------------------------------------------

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_transactions")


def sales_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_kpis(_sales(spark, data_dir))


def late_sales_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_sales_report(_sales(spark, data_dir))


def hourly_sales_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales_profile(_sales(spark, data_dir))


def dedupe_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_transactions(_sales(spark, data_dir))


def orphan_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_sales(_sales(spark, data_dir), read_table(spark, data_dir, "product_feed"))


def price_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_audit(_sales(spark, data_dir), curate_catalog(read_table(spark, data_dir, "product_feed")))


def discount_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_impact(_sales(spark, data_dir), curate_catalog(read_table(spark, data_dir, "product_feed")))


def approx_distinct_skus_sold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_skus_sold(_sales(spark, data_dir))


def approx_top_skus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_skus(_sales(spark, data_dir))


def approx_ticket_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ticket_quantiles(_sales(spark, data_dir))
