"""Product catalog: curate landed product records into the typed, day-partitioned
product table, and derive the views a merchandising team reads from it
(current snapshot, price history, versioned dimension, day-over-day diff,
pricing KPIs, category tree, landed-file checks and a quarantine split)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.ordering import asc, desc
from retail_lake.functions.paths import date_from_segment, file_stamp
from retail_lake.functions.prices import discount_pct, on_sale
from retail_lake.operators.pick import first_per_key
from retail_lake.operators.rules import Rule, failed_rule_names, not_null
from retail_lake.schemas import PRODUCTS
from retail_lake.settings import DEFAULT_RUN_TS
from retail_lake.sources.tables import read_table

CURATED_COLUMNS = [f.name for f in PRODUCTS.fields]

# Order that picks one product row among rows of the same SKU and day.
DAY_ROW_ORDER = [asc("name"), asc("regular_price"), asc("sale_price"), asc("category")]


def _ts(run_ts: _dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def curate_catalog(feed: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Landed product records -> curated product rows, one per input row.

    Nothing is dropped or deduplicated. ``dt`` is the ``dt=YYYY-MM-DD`` segment
    of the source path; the category is the second level of the category
    path; the sale flag and discount follow the price formulas. One projection,
    no shuffle.
    """
    rp, sp = F.col("regularPrice").cast("double"), F.col("salePrice").cast("double")
    return feed.select(
        F.col("sku").cast("long").alias("sku"),
        F.col("name").cast("string").alias("name"),
        F.lit(None).cast("string").alias("brand"),
        rp.alias("regular_price"),
        sp.alias("sale_price"),
        on_sale(sp, rp).alias("on_sale"),
        F.get(F.col("categoryPath"), 1).getField("name").alias("category"),
        F.lit(None).cast("double").alias("review_average"),
        F.lit(None).cast("boolean").alias("online_availability"),
        discount_pct(rp, sp).alias("discount_pct"),
        _ts(run_ts).alias("ingested_at"),
        date_from_segment(F.col("source_path")).alias("dt"),
    )


def catalog_latest_snapshot(curated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL SKU: its most recent snapshot (NULL day lowest),
    ties broken by name, regular price, sale price and category.

    ``columns`` limits the carried columns (the order columns are always
    kept), so a caller that needs a few of them moves less data.
    """
    keep = CURATED_COLUMNS if columns is None else list(dict.fromkeys(
        ["sku", "dt", "name", "regular_price", "sale_price", "category", *columns]))
    return first_per_key(
        curated.where(F.col("sku").isNotNull()).select(*keep), ["sku"], [desc("dt")] + DAY_ROW_ORDER
    ).select(*keep)


def catalog_day_rows(curated: DataFrame) -> DataFrame:
    """One product row per (sku, dt) with both known."""
    return first_per_key(
        curated.where(F.col("sku").isNotNull() & F.col("dt").isNotNull()), ["sku", "dt"], DAY_ROW_ORDER
    ).select(*CURATED_COLUMNS)


def price_change_history(curated: DataFrame) -> DataFrame:
    """Each day a SKU's regular or sale price differs from its previous listed
    day, plus its first day. Gaps between listings do not break the
    comparison; NULL equals NULL."""
    day = catalog_day_rows(curated).select("sku", "dt", "regular_price", "sale_price")
    w = Window.partitionBy("sku").orderBy("dt")
    prev = day.select(
        "*",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("regular_price").over(w).alias("prev_regular_price"),
        F.lag("sale_price").over(w).alias("prev_sale_price"),
    )
    reg = ~F.col("regular_price").eqNullSafe(F.col("prev_regular_price"))
    sale = ~F.col("sale_price").eqNullSafe(F.col("prev_sale_price"))
    change = (F.when(F.col("prev_dt").isNull(), F.lit("first"))
              .when(reg & sale, F.lit("both"))
              .when(reg, F.lit("regular"))
              .when(sale, F.lit("sale")))
    return prev.select(
        "sku", "dt", "prev_dt", "regular_price", "sale_price",
        "prev_regular_price", "prev_sale_price", change.alias("change"),
    ).where(F.col("change").isNotNull())


SCD2_VALUES = ["name", "category", "regular_price", "sale_price"]


def catalog_history_scd2(curated: DataFrame) -> DataFrame:
    """Versioned product dimension: per SKU, consecutive listed days with equal
    (name, category, regular price, sale price) form one version valid from its
    first day until the next version starts."""
    day = catalog_day_rows(curated).select("sku", "dt", *SCD2_VALUES)
    return versions_from_days(day)


def versions_from_days(day: DataFrame) -> DataFrame:
    """Collapse one-row-per-(sku, dt) listings into validity ranges."""
    w = Window.partitionBy("sku").orderBy("dt")
    values = F.struct(*SCD2_VALUES)
    prev = F.lag(values).over(w)
    starts = day.withColumn("_new", (prev.isNull() | ~values.eqNullSafe(prev)).cast("int"))
    numbered = starts.withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("sku", "_version").agg(
        F.min("dt").alias("valid_from"),
        *[F.min(c).alias(c) for c in SCD2_VALUES],
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    return versions.select(
        "sku", "valid_from", nxt.alias("valid_to"), "name", "category",
        "regular_price", "sale_price", nxt.isNull().alias("is_current"),
    )


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The versions found in only one of two dimensions: ``change`` is 'removed'
    for those of ``before`` and 'added' for those of ``after``. Versions are the
    same if all their columns are, NULL equal to NULL."""
    columns = ["sku", "valid_from", "valid_to", *SCD2_VALUES, "is_current"]
    sides = before.select(*columns, F.lit(-1).alias("_side")).unionByName(after.select(*columns, F.lit(1).alias("_side")))
    return sides.groupBy(*columns).agg(F.sum("_side").alias("_side")).where(F.col("_side") != 0).select(
        F.when(F.col("_side") > 0, "added").otherwise("removed").alias("change"), *columns)


def catalog_daily_diff(curated: DataFrame) -> DataFrame:
    """SKUs added, removed or changed between each ingest day and the previous
    one. Unchanged SKUs and the first day give no rows."""
    day = catalog_day_rows(curated).select("sku", "dt", F.struct(*SCD2_VALUES).alias("v"))
    # One row per ingest day: bounded by the calendar, so a single ordered
    # window over it is cheap.
    days = day.select("dt").distinct()
    pairs = days.select("dt", F.lag("dt").over(Window.orderBy("dt")).alias("prev_dt"))
    cur = day.join(pairs.where(F.col("prev_dt").isNotNull()), "dt")
    prev = day.join(
        pairs.where(F.col("prev_dt").isNotNull()).select(
            F.col("prev_dt").alias("dt"), F.col("dt").alias("next_dt")), "dt"
    ).select(F.col("sku").alias("p_sku"), F.col("dt").alias("p_dt"), "next_dt", F.col("v").alias("pv"))
    both = cur.join(
        prev, (cur["sku"] == prev["p_sku"]) & (cur["prev_dt"] == prev["p_dt"]), "full_outer")
    change = (F.when(F.col("p_sku").isNull(), F.lit("added"))
              .when(F.col("sku").isNull(), F.lit("removed"))
              .when(~F.col("v").eqNullSafe(F.col("pv")), F.lit("changed")))
    return both.select(
        F.coalesce(F.col("dt"), F.col("next_dt")).alias("dt"),
        F.coalesce(F.col("prev_dt"), F.col("p_dt")).alias("prev_dt"),
        F.coalesce(F.col("sku"), F.col("p_sku")).alias("sku"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def pricing_kpis(curated: DataFrame) -> DataFrame:
    """Daily pricing KPIs per category over every curated row with a day."""
    on_sale_rows = F.count("on_sale")
    return curated.where(F.col("dt").isNotNull()).groupBy("dt", "category").agg(
        F.count_distinct("sku").alias("products"),
        F.count(F.lit(1)).alias("records"),
        F.when(on_sale_rows > 0, F.count_if(F.col("on_sale")) / on_sale_rows).alias("on_sale_share"),
        F.avg("regular_price").alias("avg_regular_price"),
        F.avg("sale_price").alias("avg_sale_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.max("discount_pct").alias("max_discount_pct"),
    )


def approx_price_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile sale price per day and category.

    ``percentile_approx`` keeps a mergeable sketch per group, so large groups
    combine map-side; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("sale_price", [0.5, 0.9], accuracy)
    return (curated.where(F.col("dt").isNotNull() & F.col("sale_price").isNotNull())
            .groupBy("dt", "category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("dt", "category", "n", F.col("_q")[0].alias("p50_sale_price"),
                    F.col("_q")[1].alias("p90_sale_price")))


def category_hierarchy(feed: DataFrame) -> DataFrame:
    """Distinct (dt, sku, level, category, parent) rows from each record's
    category path, root at level 0."""
    exploded = feed.select(
        date_from_segment(F.col("source_path")).alias("dt"), "sku", "categoryPath",
        F.posexplode("categoryPath").alias("pos", "node"),
    )
    return exploded.select(
        "dt", "sku", F.col("pos").cast("int").alias("level"),
        F.col("node").getField("name").alias("category"),
        F.when(F.col("pos") > 0, F.get(F.col("categoryPath"), F.col("pos") - 1).getField("name"))
        .alias("parent"),
    ).distinct()


RAW_FIELDS = ["sku", "name", "regularPrice", "salePrice", "categoryPath"]


def dedupe_bronze_products(feed: DataFrame) -> DataFrame:
    """Collapse exactly repeated landed records within each ingest day and
    count the copies. Grouping is map-side combined, so heavy repetition
    shrinks before the shuffle."""
    return (feed.select(date_from_segment(F.col("source_path")).alias("dt"), *RAW_FIELDS)
            .groupBy("dt", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("copies")))


def landed_file_inventory(feed: DataFrame) -> DataFrame:
    """Per landed file: ingest day, name stamp, records, distinct SKUs, exact
    repeats and whether it arrived after its day."""
    per_row = feed.groupBy("source_path", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("source_path").agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("sku").alias("skus"),
    )
    dt = date_from_segment(F.col("source_path"))
    stamp = file_stamp(F.col("source_path"))
    return per_file.select(
        "source_path", dt.alias("dt"), stamp.alias("file_stamp"),
        F.col("records").cast("long").alias("records"), "skus",
        (F.col("records") - F.col("_distinct_rows")).cast("long").alias("repeated_records"),
        (stamp > dt).alias("late"),
    )


def quarantine_rules() -> list[Rule]:
    """Rules a curated product row must pass to enter the product table."""
    return [
        not_null("sku"),
        not_null("dt"),
        not_null("name"),
        Rule("regular_price_positive", F.coalesce(F.col("regular_price") > 0, F.lit(False))),
        not_null("sale_price"),
        Rule("sale_price_range",
             (F.col("sale_price") >= 0) & (F.col("sale_price") <= F.col("regular_price"))),
    ]


def split_quarantine(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with ``failed_rules``). Every curated
    row lands in exactly one of the two."""
    tagged = curated.withColumn("failed_rules", failed_rule_names(quarantine_rules()))
    bad = F.size("failed_rules") > 0
    return tagged.where(~bad).drop("failed_rules"), tagged.where(bad)


def curate_with_quarantine(feed: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The quarantined share of the curated products."""
    return split_quarantine(curate_catalog(feed, run_ts))[1]


# -- entry points over a data folder ------------------------------------------------

def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_catalog(read_table(spark, data_dir, "product_feed"))


def curate_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curated(spark, data_dir)


def catalog_latest_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_latest_snapshot(_curated(spark, data_dir))


def price_change_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_history(_curated(spark, data_dir))


def catalog_history_scd2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_history_scd2(_curated(spark, data_dir))


def catalog_daily_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_daily_diff(_curated(spark, data_dir))


def pricing_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing_kpis(_curated(spark, data_dir))


def approx_price_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles(_curated(spark, data_dir))


def category_hierarchy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_hierarchy(read_table(spark, data_dir, "product_feed"))


def dedupe_bronze_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_bronze_products(read_table(spark, data_dir, "product_feed"))


def landed_file_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_file_inventory(read_table(spark, data_dir, "product_feed"))


def curate_with_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_with_quarantine(read_table(spark, data_dir, "product_feed"))
