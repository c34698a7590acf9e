"""Values encoded in file paths: the ``dt=`` ingest day of landed product files,
the ``run_date=`` of staged KPI files and the stamp in a landed file's name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_segment(path: Column, key: str = "dt") -> Column:
    """The date in a ``<key>=YYYY-MM-DD`` path segment; NULL if absent or not a
    real date."""
    text = F.regexp_extract(path, rf"(?:^|/){key}=(\d{{4}}-\d{{2}}-\d{{2}})(?:/|$)", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def date_after_marker(path: Column, marker: str) -> Column:
    """The date right after ``marker`` anywhere in the path, e.g.
    ``run_date=2024-01-11``; NULL if absent or invalid."""
    text = F.regexp_extract(path, rf"{marker}(\d{{4}}-\d{{2}}-\d{{2}})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stamp(path: Column, prefix: str = "products_") -> Column:
    """Date of the first run of exactly eight digits ``YYYYMMDD`` after
    ``prefix`` in the file name; NULL if absent or invalid."""
    text = F.regexp_extract(file_name(path), rf"{prefix}(?:.*?[^0-9])?([0-9]{{8}})(?:[^0-9]|$)", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyyMMdd")
