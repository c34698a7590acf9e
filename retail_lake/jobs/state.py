"""Small durable job state (watermarks) kept as a JSON table next to the data,
written only after the data write it describes succeeded.

Timestamps are stored as epoch microseconds so no precision is lost."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from retail_lake.sinks.partitioned import path_exists

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def read_watermark(spark: SparkSession, path: str) -> _dt.datetime | None:
    """The stored high-water mark, or None when no run has completed yet."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema("watermark_us long").json(path).agg(F.max("watermark_us")).collect()
    if not rows or rows[0][0] is None:
        return None
    return _EPOCH + _dt.timedelta(microseconds=rows[0][0])


def write_watermark(spark: SparkSession, path: str, value: _dt.datetime) -> None:
    """Replace the stored high-water mark (one tiny file)."""
    if value.tzinfo is None:
        value = value.astimezone(_dt.timezone.utc)
    micros = (value - _EPOCH) // _dt.timedelta(microseconds=1)
    (spark.createDataFrame([(micros,)], "watermark_us long").coalesce(1)
     .write.mode("overwrite").json(path))
