"""Keyed upsert of a batch of updates into a table's rows.

The newest update per key (by an explicit order) replaces every target row
with that key, or is inserted; target rows of other keys stay as they are,
repeats included. Keys compare NULL equal to NULL. Applying the same updates
twice gives the same rows, so a rerun is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from retail_lake.functions.ordering import Order
from retail_lake.operators.pick import first_per_key


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """``target`` with each key of ``updates`` replaced by its newest update.
    Both sides must have the same columns."""
    newest = first_per_key(updates, keys, order).select(*target.columns)
    touched = newest.select(*[newest[k].alias(f"_u_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(touched[f"_u_{k}"])
        cond = c if cond is None else cond & c
    return target.join(touched, cond, "left_anti").unionByName(newest)
