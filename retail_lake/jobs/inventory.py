"""Inventory write jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.plans.inventory import latest_inventory_snapshot
from retail_lake.schemas import INVENTORY
from retail_lake.sinks.partitioned import WriteReport, overwrite_partitions

SNAPSHOTS = T.StructType(list(INVENTORY.fields) + [T.StructField("versions", T.LongType(), True)])


def latest_inventory_job(stock: DataFrame, table_path: str,
                         arrived_after: _dt.datetime | None = None) -> WriteReport:
    """Rewrite the reduced snapshot table only for days that received new
    snapshots after ``arrived_after`` (all days when None); each rewritten day
    is recomputed from every snapshot of that day."""
    if arrived_after is not None:
        days = (stock.where(F.col("ingested_at") > F.lit(arrived_after).cast("timestamp"))
                .select("dt").distinct())
        stock = stock.join(days, "dt", "left_semi")
    return overwrite_partitions(latest_inventory_snapshot(stock), table_path, SNAPSHOTS)
