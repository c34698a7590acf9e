"""As-of lookup by calendar day.

For each left row, take the right row of the same key with the greatest day on
or before the left row's day. Spark has no as-of join, so it is built from
three steps that each stay bounded:

1. the distinct (key, day) pairs of the left side that need a lookup (an
   aggregate, so a hot key collapses to one row per day);
2. those pairs unioned with the right rows and ordered by day within each key;
   a window carries the last right row forward (``last(..., ignorenulls)``),
   right rows sorting before pairs of the same day. A window partition holds
   at most the key's distinct days plus its right rows, both bounded by the
   calendar;
3. an equi-join of the left rows with the resolved pairs on (key, day), which
   spreads a hot key over as many partitions as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_by_day(left: DataFrame, right: DataFrame, key: str, left_day: str,
                right_day: str, how: str = "inner") -> DataFrame:
    """Join each ``left`` row to the ``right`` row in effect on its day.

    ``right`` must hold at most one row per (key, day) and no NULL key or day.
    The right day is kept as ``right_day``; the other right columns are added
    as they are. ``how`` is ``inner`` (lines without a row in effect are left
    out) or ``left``.
    """
    payload = [c for c in right.columns if c != key]
    pairs = left.where(F.col(key).isNotNull() & F.col(left_day).isNotNull()).select(
        F.col(key).alias("_k"), F.col(left_day).alias("_d")).distinct()
    listed = right.select(
        F.col(key).alias("_k"), F.col(right_day).alias("_d"), F.lit(0).alias("_side"),
        F.struct(*payload).alias("_row"))
    asked = pairs.select("_k", "_d", F.lit(1).alias("_side"),
                         F.lit(None).cast(listed.schema["_row"].dataType).alias("_row"))
    w = (Window.partitionBy("_k").orderBy("_d", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = (listed.unionByName(asked)
                .withColumn("_in_effect", F.last("_row", ignorenulls=True).over(w))
                .where((F.col("_side") == 1) & F.col("_in_effect").isNotNull())
                .select("_k", "_d", *[F.col(f"_in_effect.{c}").alias(c) for c in payload]))
    cond = [left[key] == resolved["_k"], left[left_day] == resolved["_d"]]
    return left.join(resolved, cond, how).drop("_k", "_d")
