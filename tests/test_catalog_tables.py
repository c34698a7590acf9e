"""Catalog tables: DDL from a schema and partition-only overwrite."""

import datetime as dt

from retail_lake.schemas import GOLD_KPIS
from retail_lake.sinks.catalog import create_table, insert_partitions


def test_insert_replaces_only_present_days(spark, tmp_path):
    name = "kpi_mart_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, GOLD_KPIS, location=str(tmp_path / "t"))
    cols = [f.name for f in GOLD_KPIS.fields]
    assert spark.table(name).columns == [c for c in cols if c != "dt"] + ["dt"]

    def rows(days, units):
        data = [(d, 1, None, None, 1, units, 1.0, 1.0, None, None, None, 0.0, None, None, 0.0, None) for d in days]
        return spark.createDataFrame(data, GOLD_KPIS)

    insert_partitions(rows([dt.date(2024, 1, 1), dt.date(2024, 1, 2)], 1), name)
    insert_partitions(rows([dt.date(2024, 1, 2), dt.date(2024, 1, 3)], 2), name)
    got = sorted((r.dt.day, r.units_sold) for r in spark.table(name).collect())
    assert got == [(1, 1), (2, 2), (3, 2)]
    spark.sql(f"DROP TABLE {name}")
