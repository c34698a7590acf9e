"""Small helpers for operators that add scratch columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_name(df: DataFrame, base: str) -> str:
    """A column name not used by ``df``."""
    taken = set(df.columns)
    name = f"_{base}"
    i = 0
    while name in taken:
        i += 1
        name = f"_{base}{i}"
    return name
