"""Generators' properties, the schema drift report and the demand forecast."""

import datetime as dt
import json

import pandas as pd
import pytest

from retail_lake.plans.catalog import curate_catalog
from retail_lake.plans.generate import EmptyPoolError, generate_inventory, generate_sales
from retail_lake.sources.tables import read_table
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def curated(spark, sf_small):
    return curate_catalog(read_table(spark, sf_small, "product_feed"))


def _keyed(df, key):
    return sorted(map(tuple, df.orderBy(*key).collect()))


def test_inventory_ranges_and_partition_independence(spark, curated):
    inv = generate_inventory(curated)
    skus = curated.where("sku IS NOT NULL").select("sku").distinct().count()
    assert inv.count() == skus * 30 * 5
    bad = inv.where("stock_on_hand NOT BETWEEN 5 AND 50 OR stock_reserved < 0 "
                    "OR stock_reserved > floor(stock_on_hand / 3)").count()
    assert bad == 0
    again = generate_inventory(curated.repartition(7))
    assert _keyed(inv, ["dt", "sku", "store_id"]) == _keyed(again, ["dt", "sku", "store_id"])


def test_sales_counts_ranges_and_partition_independence(spark, curated):
    sales = generate_sales(curated, days=10, per_day=50)
    per_day = {r.dt: r["count"] for r in sales.groupBy("dt").count().collect()}
    assert len(per_day) == 10 and set(per_day.values()) == {50}
    assert sales.select("transaction_id").distinct().count() == 500
    pool = {(r.sku, r.sale_price) for r in curated.where("sku IS NOT NULL AND sale_price IS NOT NULL")
            .select("sku", "sale_price").distinct().collect()}
    rows = sales.collect()
    assert all((r.sku, r.unit_price) in pool for r in rows)
    assert all(1 <= r.quantity <= 5 and 1 <= r.store_id <= 5 for r in rows)
    assert all(r.total_price == r.unit_price * r.quantity for r in rows)
    ts = spark_rows(sales.select("ts", "dt"))
    secs = (ts["ts"] - pd.to_datetime(ts["dt"])).dt.total_seconds()
    assert secs.between(9 * 3600, 22 * 3600 - 1).all()
    again = generate_sales(curated.repartition(5), days=10, per_day=50)
    assert _keyed(sales, ["transaction_id"]) == _keyed(again, ["transaction_id"])
    with pytest.raises(EmptyPoolError):
        generate_sales(curated.where("sku IS NULL"), days=1, per_day=1)


def _brute_forecast(sales, stock, horizon=7, weeks=4, recent_days=14, w=0.5):
    last = sales["dt"].max()
    stock = stock[(stock["dt"] <= last) & stock["sku"].notna() & stock["store_id"].notna()]
    stock = stock.sort_values(["ingested_at", "stock_on_hand", "stock_reserved"], na_position="first")
    on_hand = {(r.sku, r.store_id, r.dt): r.stock_on_hand for r in stock.itertuples()}
    units = {}
    for r in sales[sales["sku"].notna() & sales["store_id"].notna()].itertuples():
        units[r.sku, r.store_id, r.dt] = units.get((r.sku, r.store_id, r.dt), 0) + r.quantity

    def mean(pair, ages):
        days = [(*pair, last - dt.timedelta(days=a)) for a in ages]
        clean = [d for d in days if d not in on_hand or units.get(d, 0) < on_hand[d]]
        return sum(units.get(d, 0) for d in clean or days) / len(clean or days)
    return {(*pair, last + dt.timedelta(days=k)):
            w * mean(pair, [7 * i - k for i in range(1, 2 * weeks) if 0 <= 7 * i - k < 7 * weeks])
            + (1 - w) * mean(pair, range(recent_days))
            for pair in {key[:2] for key in [*on_hand, *units]} for k in range(1, horizon + 1)}
