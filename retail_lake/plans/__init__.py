"""The data flow's jobs. Each module holds pure ``DataFrame -> DataFrame``
transforms, ``*_query(spark, data_dir)`` entry points that read the given
tables and apply them with default parameters, and, beside them, DuckDB SQL
files that state the same results for cross-checking."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named after
    the tables.

    A ``{{fragment}}`` placeholder stands for a shared common table expression
    kept in ``fragments/<fragment>.sql`` (curated products, current inventory,
    the KPI mart, ...).
    """
    base = resources.files(__package__)
    text = base.joinpath(f"{name}.sql").read_text()
    while "{{" in text:  # a fragment may use others
        text = re.sub(
            r"\{\{(\w+)\}\}",
            lambda m: base.joinpath("fragments", f"{m.group(1)}.sql").read_text().strip(),
            text,
        )
    return text
