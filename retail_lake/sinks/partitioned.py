"""Partitioned Parquet tables addressed by path.

``overwrite_partitions`` uses Spark's dynamic partition overwrite: only the
partitions present in the written rows are replaced, every other partition
stays, and empty input changes nothing. Plain Parquet has no atomic
multi-partition commit, so these writers assume a single writer per table.
Rows are counted with ``observe`` during the write itself, so counting costs no
extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.schemas import conform


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def create_partitioned_table(spark: SparkSession, path: str, schema: T.StructType,
                             partition_by: tuple[str, ...] = ("dt",)) -> None:
    """Create an empty typed table at ``path`` if none is there yet."""
    if table_exists(spark, path):
        return
    (spark.createDataFrame([], schema).write.mode("append")
     .partitionBy(*partition_by).parquet(path))


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType,
                         partition_by: tuple[str, ...] = ("dt",),
                         file_format: str = "parquet") -> WriteReport:
    """Replace the partitions of ``path`` present in ``df``; keep all others.

    The rows are conformed to the table's column order and types first, and
    rebalanced on the partition columns so each partition gets few files.
    """
    spark = df.sparkSession
    if file_format == "parquet":
        create_partitioned_table(spark, path, schema, partition_by)
    rows = conform(df, schema).hint("rebalance", *partition_by)
    rows, obs = _counted(rows, "overwrite_partitions")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(file_format).save(path))
    return WriteReport(path, int(obs.get.get("rows", 0)))


def empty_days(days: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the rows of each ``dt`` in ``days`` with nothing, where the
    table at ``path`` has that day. One step per day."""
    spark = days.sparkSession
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "dt"]))
    stored = spark.read.schema(schema).parquet(path).select("dt")
    for (day,) in days.select("dt").intersect(stored).collect():
        name = day.isoformat() if day else "__HIVE_DEFAULT_PARTITION__"
        empty.write.mode("overwrite").parquet(f"{path}/dt={name}")


def append_rows(df: DataFrame, path: str, schema: T.StructType,
                partition_by: tuple[str, ...] = ("dt",)) -> WriteReport:
    """Append conformed rows to a partitioned table."""
    spark = df.sparkSession
    create_partitioned_table(spark, path, schema, partition_by)
    rows = conform(df, schema)
    rows, obs = _counted(rows.hint("rebalance", *partition_by) if partition_by else rows, "append_rows")
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return WriteReport(path, int(obs.get.get("rows", 0)))
