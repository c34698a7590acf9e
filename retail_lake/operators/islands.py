"""Runs of consecutive calendar days and the days missing between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Maximal runs of consecutive days per key: ``run_start``, ``run_end``,
    ``days``. Input may repeat (key, day); a missing day ends a run.

    Classic gaps-and-islands: ``day - dense_rank`` is constant inside a run.
    The window holds one row per (key, day), so its size is bounded by the
    calendar, not by the number of input rows.
    """
    distinct_days = df.select(*keys, day).dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(day)
    tagged = distinct_days.withColumn(
        "_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return (tagged.groupBy(*keys, "_island")
            .agg(F.min(day).alias("run_start"), F.max(day).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def missing_days(df: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Calendar days absent per key between its first and last day.

    Only the gaps are expanded, so the output costs what it returns.
    """
    distinct_days = df.select(*keys, day).dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(day)
    nxt = distinct_days.withColumn("_next", F.lead(day).over(w))
    gaps = nxt.where(F.datediff(F.col("_next"), F.col(day)) > 1)
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.date_add(F.col(day), 1), F.date_sub(F.col("_next"), 1))).alias(day),
    )
