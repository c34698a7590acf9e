"""Entry points that replay a stored table through each streaming job until
the input is exhausted, and return the final result.

The replay uses an ``availableNow`` trigger over the table's Parquet files,
with output and checkpoint in a fresh folder under the shared scratch root.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.schemas import FEED_PAGES, INVENTORY, LANDED_PRODUCTS, SALES
from retail_lake.settings import new_scratch_dir
from retail_lake.sinks.partitioned import path_exists


STREAM_LOW_STOCK_ALERTS_SQL = resources.files(__package__).joinpath("stream_low_stock_alerts.sql").read_text()
STREAM_HOURLY_REVENUE_SQL = resources.files(__package__).joinpath("stream_hourly_revenue.sql").read_text()
STREAM_DEDUP_TRANSACTIONS_SQL = resources.files(__package__).joinpath("stream_dedup_transactions.sql").read_text()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
