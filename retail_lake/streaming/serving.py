"""Load staged KPI files into the serving table as they land.

The stage folder is read with the file stream source, so the checkpoint
records which files were already read. Each micro-batch appends the rows of
files the serving table does not hold yet; because the serving table's
``source_file`` column is itself the record of loaded files, a replayed batch,
or a fresh checkpoint over the same folder, loads nothing twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_lake.jobs.serving import load_new_stage_files_job
from retail_lake.schemas import KPI_STAGE

# Columns stored in a staged KPI file; the file itself names the batch.
STAGED_FILE = T.StructType([f for f in KPI_STAGE.fields if f.name != "stage_file"])


def staged_file_stream(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Rows of every Parquet file under ``stage_dir``, with the file's path as
    ``stage_file``."""
    rows = (spark.readStream.schema(STAGED_FILE).option("recursiveFileLookup", "true")
            .parquet(stage_dir))
    return rows.select(F.col("_metadata.file_path").alias("stage_file"), *STAGED_FILE.fieldNames())


def start_load_stage_files(spark: SparkSession, stage_dir: str, serving_path: str,
                           checkpoint: str, run_ts: _dt.datetime,
                           available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, epoch: int) -> None:
        load_new_stage_files_job(batch.sparkSession, batch, serving_path, run_ts)

    writer = staged_file_stream(spark, stage_dir).writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
