"""Reading the corpus tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lake.settings import new_scratch_dir

BATCH_ROWS = 1000


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def hand_over_few_rows(spark: SparkSession) -> None:
    """Let Spark hand rows to Python functions by the thousand at most.

    Its default of ten thousand suits short rows. Of long texts that many take tens of MB, several times in each task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a recomputation.
    """
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
