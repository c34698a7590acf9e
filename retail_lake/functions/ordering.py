"""Sort keys for choosing one row per group with an aggregate.

``sort_key([asc("name"), desc("ingested_at")])`` builds a struct whose natural
ascending order is the requested order with NULLs last in every position, so
``min_by(row, key)`` returns the first row. Aggregates combine map-side before
the shuffle, so a key holding a large share of the rows does not land whole in
one task the way a window partition would.

Descending order negates numbers, dates and timestamps. Text cannot be
negated, so a descending text column is replaced by a key that sorts in the
reverse byte order of its UTF-8 text (Spark compares strings byte-wise): the
hex digits of the bytes, each complemented (0<->F, 1<->E, ...), followed by a
terminator above every hex digit so that a longer text sorts before its own
prefix. Other types fall back to a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    column: str
    descending: bool = False


def asc(column: str) -> Order:
    return Order(column, False)


def desc(column: str) -> Order:
    return Order(column, True)


# Hex digits in order and their complements, and a terminator above them.
_HEX = "0123456789ABCDEF"
_HEX_COMPLEMENT = "FEDCBA9876543210"
_TERMINATOR = "Z"


def descending_text(col: Column) -> Column:
    """A string whose ascending order is the descending byte order of ``col``."""
    return F.concat(F.translate(F.hex(F.encode(col, "UTF-8")), _HEX, _HEX_COMPLEMENT), F.lit(_TERMINATOR))


def _negated(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return descending_text(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.BooleanType):
        return -col.cast("int")
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"cannot order {dtype.simpleString()} descending inside an aggregate")


def can_aggregate(df: DataFrame, order: list[Order]) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(
        not o.descending or isinstance(types[o.column], T.NumericType | T.DateType | T.StringType
                                       | T.TimestampType | T.TimestampNTZType | T.BooleanType)
        for o in order
    )


def sort_key(df: DataFrame, order: list[Order]) -> Column:
    """Struct that sorts ascending in ``order``, NULLs last everywhere."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, o in enumerate(order):
        col = F.col(o.column)
        value = _negated(col, types[o.column]) if o.descending else col
        parts += [col.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*parts)


def window_order(order: list[Order]) -> list[Column]:
    """The same order for a window specification."""
    return [F.col(o.column).desc_nulls_last() if o.descending else F.col(o.column).asc_nulls_last()
            for o in order]
