"""Plan checks over every batch query, and the control-total laws."""

import re

import pytest
from pyspark.sql import functions as F

from retail_lake.plans.kpis import gold_sales_reconciliation_query


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_reconciliation_laws(spark, sf_mid):
    rows = gold_sales_reconciliation_query(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert r.gold_units == r.sales_units
        assert r.gold_revenue == pytest.approx(r.sales_revenue, rel=1e-9, abs=1e-6)
        assert r.revenue_gap >= -1e-6


def test_scans_prune_columns(spark, sf_small):
    from retail_lake.plans.sales import sales_kpis_query
    plan = sales_kpis_query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert schemas == ["struct<transaction_id:string,store_id:int,quantity:int,total_price:double,dt:date>"]


def test_incremental_refresh_prunes_day_partitions(spark, sf_small, tmp_path):
    from retail_lake.plans.catalog import curate_catalog
    from retail_lake.plans.kpis import incremental_gold_refresh
    from retail_lake.schemas import INVENTORY, SALES
    from retail_lake.sources.tables import read_table
    read_table(spark, sf_small, "store_transactions").write.partitionBy("dt").parquet(str(tmp_path / "s"))
    read_table(spark, sf_small, "store_stock").write.partitionBy("dt").parquet(str(tmp_path / "i"))
    gold = incremental_gold_refresh(
        spark.read.schema(SALES).parquet(str(tmp_path / "s")),
        curate_catalog(read_table(spark, sf_small, "product_feed")),
        spark.read.schema(INVENTORY).parquet(str(tmp_path / "i")))
    gold.write.format("noop").mode("overwrite").save()
    plan = gold._jdf.queryExecution().executedPlan().toString().lower()
    assert "dynamicpruningexpression" in plan
