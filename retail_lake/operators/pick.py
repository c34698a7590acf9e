"""Keep one row per key, chosen by an explicit order.

When the order can be folded into a sort-key struct (numbers, dates,
timestamps, booleans and text, either direction) the choice is an aggregate
(``min_by``), which combines rows map-side before the shuffle: a key that holds
a third of all rows costs one partial row per task instead of a hot window
partition. Other orders use ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.operators.names import unique_name
from retail_lake.functions.ordering import Order, can_aggregate, sort_key, window_order


def first_per_key(df: DataFrame, keys: list[str], order: list[Order],
                  count_as: str | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL equal to NULL): the first in ``order``.

    Rows still tied on every order column are interchangeable. With
    ``count_as`` the result also carries the number of input rows per key.
    """
    cols = df.columns
    if can_aggregate(df, order):
        row = unique_name(df, "row")
        aggs = [F.min_by(F.struct(*[F.col(c) for c in cols if c not in keys]),
                         sort_key(df, order)).alias(row)]
        if count_as:
            aggs.append(F.count(F.lit(1)).alias(count_as))
        picked = df.groupBy(*keys).agg(*aggs)
        out = [F.col(k) for k in keys] + [F.col(f"{row}.{c}").alias(c) for c in cols if c not in keys]
        if count_as:
            out.append(F.col(count_as))
        return picked.select(*out).select(*cols, *([count_as] if count_as else []))
    rn = unique_name(df, "rn")
    w = Window.partitionBy(*keys).orderBy(*window_order(order))
    ranked = df.withColumn(rn, F.row_number().over(w))
    if count_as:
        ranked = ranked.withColumn(count_as, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return ranked.where(F.col(rn) == 1).drop(rn)
