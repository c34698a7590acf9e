"""Write generated stock and sales days; older days stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from retail_lake.plans.generate import (
    DEFAULT_AS_OF, DEFAULT_DAYS, DEFAULT_PER_DAY, DEFAULT_SEED, DEFAULT_STORES,
    generate_inventory, generate_sales,
)
from retail_lake.schemas import INVENTORY, SALES
from retail_lake.sinks.partitioned import WriteReport, overwrite_partitions


def generate_inventory_job(curated: DataFrame, table_path: str, run_ts: _dt.datetime,
                           as_of: _dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                           stores: int = DEFAULT_STORES, seed: int = DEFAULT_SEED) -> WriteReport:
    """Replace the generated days of the inventory table."""
    rows = generate_inventory(curated, as_of, days, stores, seed, run_ts)
    return overwrite_partitions(rows, table_path, INVENTORY)


def generate_sales_job(curated: DataFrame, table_path: str, run_ts: _dt.datetime,
                       as_of: _dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                       per_day: int = DEFAULT_PER_DAY, seed: int = DEFAULT_SEED) -> WriteReport:
    """Replace the generated days of the sales table."""
    rows = generate_sales(curated, as_of, days, per_day, seed, run_ts)
    return overwrite_partitions(rows, table_path, SALES)
