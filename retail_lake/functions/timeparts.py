"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders ``hour(ts)`` and ``to_date(ts)`` in the session zone; the data
flow's days and hours are UTC, so these work on epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0..23."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_midnight(day: Column, plus_days: int = 0) -> Column:
    """00:00 UTC of ``day`` plus ``plus_days`` days, as a timestamp."""
    return F.timestamp_micros((F.unix_date(day) + plus_days).cast("long") * MICROS_PER_DAY)


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two timestamps, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
