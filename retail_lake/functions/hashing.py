"""Seeded, partition-independent draws for the table generators.

``hash_u32(seed, tag, keys...)`` reads the first eight hex digits of
``md5('seed|tag|key1|key2...')`` as an unsigned integer. Dates render as
YYYY-MM-DD and integers in decimal. Unlike ``rand(seed)``, the value depends
only on the row's own keys, so reruns give equal rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c.cast("string")
    return F.lit(str(c))


def hash_input(seed: int, tag: str, *keys: Column) -> Column:
    return F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_text(k) for k in keys])


def hash_u32(seed: int, tag: str, *keys: Column) -> Column:
    """First eight hex digits of the md5 of the hash input, as a BIGINT."""
    return F.conv(F.substring(F.md5(hash_input(seed, tag, *keys)), 1, 8), 16, 10).cast("long")


def draw(lo: int | Column, hi: int | Column, seed: int, tag: str, *keys: Column) -> Column:
    """Integer in ``lo..hi`` inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.pmod(hash_u32(seed, tag, *keys), hi_c - lo_c + 1)).cast("long")


def uuid_shaped(seed: int, tag: str, *keys: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex) from the md5 of the hash input."""
    h = F.md5(hash_input(seed, tag, *keys))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
