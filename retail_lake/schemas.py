"""Schemas of every table in the data flow, and the two ways rows are fitted to a
table: strictly by the table's own column set (``conform``) or loosely by name,
ignoring case (``conform_by_name``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_B, _TS, _DT = T.BooleanType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORY_PATH = T.ArrayType(_schema(("name", _S)))

# One row per page fetched from the product API.
FEED_PAGES = _schema(
    ("response_id", _L), ("feed_id", _L), ("run_date", _DT), ("attempt", _I),
    ("page", _I), ("http_status", _I), ("body", _S), ("fetched_at", _TS),
)

# Landed raw product records, one per JSON line, with the file they came from.
PRODUCT_FEED = _schema(
    ("source_path", _S), ("sku", _L), ("name", _S), ("regularPrice", _D),
    ("salePrice", _D), ("categoryPath", CATEGORY_PATH),
)

# The product fields of one landed JSON line.
PRODUCT_RECORD = T.StructType([f for f in PRODUCT_FEED.fields if f.name != "source_path"])

# Raw product records as landed by the page job (bronze JSON lines).
LANDED_PRODUCTS = _schema(
    ("dt", _DT), ("feed_id", _L), ("page", _I), ("pos", _I), ("sku", _L),
    ("name", _S), ("regularPrice", _D), ("salePrice", _D),
    ("categoryPath", CATEGORY_PATH),
)

# Curated product table (silver), partitioned by dt.
PRODUCTS = _schema(
    ("sku", _L), ("name", _S), ("brand", _S), ("regular_price", _D),
    ("sale_price", _D), ("on_sale", _B), ("category", _S), ("review_average", _D),
    ("online_availability", _B), ("discount_pct", _D), ("ingested_at", _TS),
    ("dt", _DT),
)

# End-of-day stock per day, SKU and store (silver inventory), partitioned by dt.
INVENTORY = _schema(
    ("sku", _L), ("store_id", _I), ("stock_on_hand", _I), ("stock_reserved", _I),
    ("ingested_at", _TS), ("dt", _DT),
)

# Sale lines (silver sales), partitioned by dt.
SALES = _schema(
    ("transaction_id", _S), ("sku", _L), ("store_id", _I), ("quantity", _I),
    ("unit_price", _D), ("total_price", _D), ("ts", _TS), ("ingested_at", _TS),
    ("dt", _DT),
)

# Ordering terms per product, one row per revision.
SUPPLY_TERMS = _schema(("sku", _L), ("pack_size", _I), ("lead_days", _I), ("updated_at", _TS))

# Daily KPI mart per product and store (gold), partitioned by dt.
GOLD_KPIS = _schema(
    ("dt", _DT), ("sku", _L), ("product_name", _S), ("category", _S),
    ("store_id", _I), ("units_sold", _I), ("revenue", _D), ("avg_unit_price", _D),
    ("regular_price", _D), ("sale_price", _D), ("discount_pct", _D),
    ("margin_pct", _D), ("stock_on_hand", _I), ("stock_reserved", _I),
    ("stock_out_rate", _D), ("ingested_at", _TS),
)

GOLD_KEY = ["dt", "sku", "store_id"]

# Staged KPI files awaiting the warehouse load: the file, then the gold columns
# with a wider units_sold.
KPI_STAGE = T.StructType(
    [T.StructField("stage_file", _S, True)]
    + [
        T.StructField(f.name, _L if f.name == "units_sold" else f.dataType, True)
        for f in GOLD_KPIS.fields
    ]
)

# Serving KPI table: the gold columns, the staged file and the load time.
SERVING_KPIS = T.StructType(
    list(GOLD_KPIS.fields)
    + [T.StructField("source_file", _S, True), T.StructField("loaded_at", _TS, True)]
)

# Gold columns compared when deciding whether two KPI rows disagree.
GOLD_VALUE_COLUMNS = [f.name for f in GOLD_KPIS.fields if f.name != "ingested_at"]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_pages": FEED_PAGES,
    "product_feed": PRODUCT_FEED,
    "store_stock": INVENTORY,
    "store_transactions": SALES,
    "kpi_stage": KPI_STAGE,
    "kpi_facts": SERVING_KPIS,
    "supply_terms": SUPPLY_TERMS,
}

_INT_RANGE = {
    T.IntegerType(): (-(2**31), 2**31 - 1),
    T.ShortType(): (-(2**15), 2**15 - 1),
    T.ByteType(): (-(2**7), 2**7 - 1),
}


def checked_cast(col: Column, name: str, target: T.DataType, source: T.DataType) -> Column:
    """Cast ``col`` to ``target``; narrowing an integer that does not fit fails
    the job whatever the session's ANSI setting."""
    if target in _INT_RANGE and isinstance(source, T.IntegralType) and source != target:
        lo, hi = _INT_RANGE[target]
        return F.when(
            col.isNull() | col.between(lo, hi), col.cast(target)
        ).otherwise(
            F.raise_error(F.concat(F.lit(f"value out of range for {name} {target.simpleString()}: "),
                                   col.cast("string")))
        ).cast(target)
    if source == target:
        return col
    return col.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder ``df`` to the table's column order and cast to its types.

    The column sets must match exactly (case-sensitive); a missing or extra
    column is an error rather than a silent NULL or drop.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in set(want)]
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing={missing} extra={extra}")
    return df.select(
        *[checked_cast(F.col(f.name), f.name, f.dataType, have[f.name]).alias(f.name)
          for f in schema.fields]
    )


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` by column name, ignoring case.

    Columns the target lacks are dropped, target columns the input lacks are
    NULL, and integer narrowing out of range fails the job.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(
                checked_cast(F.col(f"`{src.name}`"), f.name, f.dataType, src.dataType).alias(f.name)
            )
    return df.select(*cols)


def ddl_columns(schema: T.StructType, partition_by: list[str]) -> str:
    """Column list for CREATE TABLE, with the partition columns last."""
    fields = [f for f in schema.fields if f.name not in partition_by] + [
        f for f in schema.fields if f.name in partition_by
    ]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
