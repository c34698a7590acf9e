"""The sales fact table: every sale once, with the product as it was on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.ordering import asc
from retail_lake.operators.asof import asof_by_day
from retail_lake.operators.pick import first_per_key
from retail_lake.plans.catalog import catalog_history_scd2, curate_catalog
from retail_lake.schemas import SALES
from retail_lake.settings import new_scratch_dir
from retail_lake.sinks.partitioned import WriteReport, create_partitioned_table, overwrite_partitions
from retail_lake.sources.tables import read_table

SALES_FACTS = T.StructType([
    *(SALES[c] for c in ("transaction_id", "sku", "store_id", "quantity", "unit_price", "total_price", "ts", "dt")),
    T.StructField("product_from", T.DateType()), T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("regular_price", T.DoubleType()),
    T.StructField("list_value", T.DoubleType()),
])
# The stored table also keeps the arrival, which decides between two deliveries of a sale.
STORED_FACTS = T.StructType([*SALES_FACTS.fields, SALES["ingested_at"]])


def sales_facts(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """The first delivery of every sale with the product version valid on its day;
    NULLs where there is none."""
    first = first_per_key(sales, ["transaction_id"], [asc("ingested_at")])
    product = versions.select("sku", F.col("valid_from").alias("product_from"), F.col("name").alias("product_name"),
                              "category", "regular_price")
    # Versions follow each other without a gap, so the latest one that began is the valid one.
    tied = asof_by_day(first, product, "sku", "dt", "product_from", how="left").drop(product["sku"])
    return tied.withColumn("list_value", F.col("regular_price") * F.col("quantity")).select(*STORED_FACTS.fieldNames())


def load_sales_facts_job(spark: SparkSession, sales: DataFrame, versions: DataFrame, facts_path: str) -> WriteReport:
    """Merge newly arrived sales into the stored fact table and tie stored ones
    anew where the dimension changed.

    Only days whose rows differ afterwards are rewritten, so the same sales and
    versions again change nothing. Runs may bring sales and products in any order.
    """
    create_partitioned_table(spark, facts_path, STORED_FACTS)
    stored = spark.read.schema(STORED_FACTS).parquet(facts_path)
    columns = SALES.fieldNames()
    merged = sales_facts(stored.select(*columns).unionByName(sales.select(*columns)), versions)
    staged = new_scratch_dir(spark, "sales-facts")
    merged.write.parquet(f"{staged}/merged")
    merged = spark.read.schema(STORED_FACTS).parquet(f"{staged}/merged")

    def contents(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("dt").agg(F.struct(F.count("*"), F.sum(F.xxhash64(*STORED_FACTS.fieldNames()).cast("decimal(38,0)"))).alias(name))

    changed = (contents(merged, "new").join(contents(stored, "old"), "dt", "left")
               .where(~F.col("new").eqNullSafe(F.col("old"))).select("dt"))
    merged.join(changed, "dt", "left_semi").write.parquet(f"{staged}/changed")
    return overwrite_partitions(spark.read.schema(STORED_FACTS).parquet(f"{staged}/changed"), facts_path, STORED_FACTS)


def load_sales_facts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after a run over all sales and product files."""
    path = new_scratch_dir(spark, "facts")
    versions = catalog_history_scd2(curate_catalog(read_table(spark, data_dir, "product_feed")))
    load_sales_facts_job(spark, read_table(spark, data_dir, "store_transactions"), versions, path)
    return spark.read.schema(STORED_FACTS).parquet(path).select(*SALES_FACTS.fieldNames())
