"""Tables registered in the session catalog.

``create_table`` issues ``CREATE TABLE IF NOT EXISTS ... USING parquet
PARTITIONED BY (...)`` generated from a schema, with dynamic partition
overwrite set in the table's own options: ``insertInto(overwrite=True)``
ignores the writer option and would otherwise delete every partition absent
from the batch. ``insert_partitions`` conforms rows to the table's column
order and types first, because ``insertInto`` matches columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_lake.schemas import conform, ddl_columns


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ("dt",), location: str | None = None) -> None:
    cols = ddl_columns(schema, list(partition_by))
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) "
        f"OPTIONS ('partitionOverwriteMode' 'dynamic'){where}")


def insert_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` present in ``df``."""
    spark = df.sparkSession
    table_schema = spark.table(name).schema
    rows = conform(df, T.StructType([f for f in table_schema.fields]))
    rows.write.insertInto(name, overwrite=True)
