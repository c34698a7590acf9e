"""Sales write jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retail_lake.plans.sales import dedupe_transactions
from retail_lake.schemas import SALES
from retail_lake.sinks.partitioned import WriteReport, overwrite_partitions

DEDUPED_SALES = T.StructType(list(SALES.fields) + [T.StructField("deliveries", T.LongType(), True)])


def dedupe_transactions_job(sales: DataFrame, table_path: str) -> WriteReport:
    """Write the first delivery of every sale message by dt. The output is a
    function of the input alone, so a rerun rewrites the same days with the
    same rows."""
    return overwrite_partitions(dedupe_transactions(sales), table_path, DEDUPED_SALES)
