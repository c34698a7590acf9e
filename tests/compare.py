"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["feed_pages", "product_feed", "store_stock", "store_transactions", "kpi_stage", "kpi_facts", "supply_terms"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, str):
        return repr(v.tolist())
    if isinstance(v, (list, tuple, dict)):
        return repr(v)
    if hasattr(v, "asDict"):
        return repr(v.asDict(recursive=True))
    return v


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([[_py(v) for v in r] for r in rows], columns=sdf.columns)


def _py(v):
    if hasattr(v, "asDict"):
        return {k: _py(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_py(x) for x in v]
    return v


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def assert_same(sdf, con, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()):
    left = spark_rows(sdf)
    right = duck_rows(con, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    keep = [c for c in left.columns if c not in ignore]
    lr, rr = _rows(left[keep], digits), _rows(right[keep], digits)
    assert len(lr) == len(rr), f"row counts differ: spark={len(lr)} duckdb={len(rr)}"
    for a, b in zip(lr, rr):
        assert _close(a, b), f"first difference:\n spark ={a}\n duckdb={b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
