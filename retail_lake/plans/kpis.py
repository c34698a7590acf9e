"""The KPI mart: daily units, revenue, prices, discount, margin, stock and
stock-out flag per product and store, with its fan-out variant, incremental
refresh and control totals.

Plan shape: sales are aggregated to (dt, sku, store_id) first; the reduced
inventory is aggregated on the same key, so the inventory join is
co-partitioned and needs no extra shuffle; the product side is one row per SKU
and joins last, broadcast by adaptive execution when its measured size is
small and sort-merged otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.prices import margin_pct, stock_out_flag
from retail_lake.plans.catalog import catalog_latest_snapshot, curate_catalog
from retail_lake.plans.inventory import reduce_inventory
from retail_lake.schemas import GOLD_KEY, GOLD_KPIS, conform
from retail_lake.settings import DEFAULT_RUN_TS
from retail_lake.sources.tables import read_table

DEFAULT_WATERMARK = _dt.datetime(2024, 2, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def sales_daily_agg(sales: DataFrame) -> DataFrame:
    """Units, revenue and plain mean unit price per (dt, sku, store_id); NULL
    keys form their own groups."""
    return sales.groupBy(*GOLD_KEY).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_price").alias("revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def _product_side(products: DataFrame) -> DataFrame:
    return products.select(
        "sku", F.col("name").alias("product_name"), "category", "regular_price",
        "sale_price", "discount_pct")


def kpis_from_parts(sales: DataFrame, products: DataFrame, inventory: DataFrame,
                    run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Join aggregated sales to the given inventory and product rows and apply
    the KPI formulas. Left joins from sales: unmatched sides give NULLs."""
    agg = sales_daily_agg(sales)
    inv = inventory.select(*GOLD_KEY, "stock_on_hand", "stock_reserved")
    joined = agg.join(inv, GOLD_KEY, "left").join(_product_side(products), "sku", "left")
    units, revenue = F.col("units_sold"), F.col("revenue")
    return conform(joined.select(
        "dt", "sku", "product_name", "category", "store_id", "units_sold", "revenue",
        "avg_unit_price", "regular_price", "sale_price", "discount_pct",
        margin_pct(revenue, F.col("regular_price"), units).alias("margin_pct"),
        "stock_on_hand", "stock_reserved",
        stock_out_flag(units, F.col("stock_on_hand")).alias("stock_out_rate"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
    ), GOLD_KPIS)


def gold_kpis(sales: DataFrame, curated: DataFrame, stock: DataFrame,
              run_ts: _dt.datetime = DEFAULT_RUN_TS, product_snapshot: str = "latest") -> DataFrame:
    """The KPI mart.

    ``product_snapshot="latest"`` joins each SKU's current catalog row and the
    current stock snapshot, one gold row per sales group. ``"all"`` joins every
    catalog snapshot and every stock row on the key alone (the fan-out mart); a
    SKU with k catalog rows then repeats its revenue k times, which
    ``gold_sales_reconciliation`` measures.
    """
    if product_snapshot == "latest":
        products = catalog_latest_snapshot(curated, ["discount_pct"])
        return kpis_from_parts(sales, products, reduce_inventory(stock), run_ts)
    if product_snapshot == "all":
        return kpis_from_parts(sales, curated, stock, run_ts)
    raise ValueError(f"product_snapshot must be 'latest' or 'all', not {product_snapshot!r}")


def touched_days(sales: DataFrame, stock: DataFrame, watermark: _dt.datetime) -> DataFrame:
    """Distinct days of sales or stock rows that arrived after ``watermark``."""
    w = F.lit(watermark).cast("timestamp")
    return (sales.where(F.col("ingested_at") > w).select("dt")
            .union(stock.where(F.col("ingested_at") > w).select("dt")).distinct())


def high_water_mark(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """One row: the greatest ``ingested_at`` seen in either table."""
    return (sales.select("ingested_at").union(stock.select("ingested_at"))
            .agg(F.max("ingested_at").alias("watermark")))


def incremental_gold_refresh(sales: DataFrame, curated: DataFrame, stock: DataFrame,
                             watermark: _dt.datetime = DEFAULT_WATERMARK,
                             run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Mart rows of the days touched since ``watermark``, computed over all rows
    of those days. The day filter is applied to both inputs before the
    aggregation, so only touched days are read past the scan; on tables
    partitioned by dt it prunes partitions."""
    days = touched_days(sales, stock, watermark)
    return gold_kpis(sales.join(days, "dt", "left_semi"), curated,
                     stock.join(days, "dt", "left_semi"), run_ts)


def gold_sales_reconciliation(sales: DataFrame, curated: DataFrame, stock: DataFrame,
                              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily control totals: sales against the mart and against the fan-out
    mart, exposing revenue duplicated by repeated catalog snapshots.

    Sales totals come straight from the sale lines. The fan-out mart repeats
    each sales group once per matching catalog row and stock row, so its
    revenue is computed as the group's revenue times those two counts, read
    off the mart's own rows, instead of materialising the repeated rows.
    """
    per_day = sales.groupBy("dt").agg(
        F.sum("quantity").cast("long").alias("sales_units"),
        F.sum("total_price").alias("sales_revenue"))
    gold = gold_kpis(sales, curated, stock, run_ts)
    catalog_rows = curated.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("_p"))
    stock_rows = stock.groupBy(*GOLD_KEY).agg(F.count(F.lit(1)).alias("_i"))
    weighted = gold.join(stock_rows, GOLD_KEY, "left").join(catalog_rows, "sku", "left")
    copies = (F.greatest(F.lit(1), F.coalesce(F.col("_p"), F.lit(0)))
              * F.greatest(F.lit(1), F.coalesce(F.col("_i"), F.lit(0))))
    totals = weighted.groupBy("dt").agg(
        F.sum("units_sold").cast("long").alias("gold_units"),
        F.sum("revenue").alias("gold_revenue"),
        F.sum(F.col("revenue") * copies).alias("fanout_revenue"))
    out = per_day.join(totals, "dt", "left")
    return out.select(
        "dt", "sales_units", "sales_revenue", "gold_units", "gold_revenue", "fanout_revenue",
        (F.col("fanout_revenue") - F.col("sales_revenue")).alias("revenue_gap"))


# -- entry points over a data folder ------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "store_transactions"),
            curate_catalog(read_table(spark, data_dir, "product_feed")),
            read_table(spark, data_dir, "store_stock"))


def gold_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_kpis(*_inputs(spark, data_dir))


def gold_kpis_all_snapshots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_kpis(*_inputs(spark, data_dir), product_snapshot="all")


def incremental_gold_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_gold_refresh(*_inputs(spark, data_dir))


def gold_sales_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_sales_reconciliation(*_inputs(spark, data_dir))
