"""Hand-worked cases for the catalog curation, the KPI mart and the page walk."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from retail_lake.functions.hashing import hash_u32
from retail_lake.plans.catalog import catalog_latest_snapshot, curate_catalog
from retail_lake.plans.kpis import gold_kpis
from retail_lake.schemas import INVENTORY, PRODUCT_FEED, SALES

RUN_TS = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)


def path(*names):
    return None if names == (None,) else [Row(name=n) for n in names]


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up product records covering the price and category edge cases.
    d1, d2 = "landing/catalog/dt=2025-01-01/products_20250101.jsonl", "landing/catalog/dt=2025-01-02/products_20250102.jsonl"
    rows = [
        (d1, 1, "Radio", 100.0, 80.0, path("All", "Audio", "Radios")),
        (d1, 2, "Cable", 10.0, 10.0, path("All")),
        (d1, 3, "Free", 0.0, 0.0, []),
        (d1, 4, "Lamp", 40.0, 50.0, path("All", "Home")),
        (d1, 5, "NoSale", 20.0, None, None),
        (d1, 6, "NoList", None, 5.0, None),
        (d1, None, "NoSku", 8.0, 6.0, None),
        (d2, 1, "Radio", 120.0, 90.0, path("All", "Audio")),
    ]
    return spark.createDataFrame(rows, PRODUCT_FEED)


def test_curated_rows_follow_price_and_category_rules(feed):
    got = {(r.dt.isoformat(), r.sku): r for r in curate_catalog(feed, RUN_TS).collect()}
    expect = {
        ("2025-01-01", 1): ("Audio", True, 20.0),
        ("2025-01-01", 2): (None, False, 0.0),
        ("2025-01-01", 3): (None, False, 0.0),
        ("2025-01-01", 4): ("Home", False, -25.0),
        ("2025-01-01", 5): (None, None, None),
        ("2025-01-01", 6): (None, None, 0.0),
        ("2025-01-01", None): (None, True, 25.0),
        ("2025-01-02", 1): ("Audio", True, 25.0),
    }
    assert len(got) == len(expect)
    for key, (category, on_sale, discount) in expect.items():
        r = got[key]
        assert (r.category, r.on_sale) == (category, on_sale), key
        assert (r.discount_pct is None and discount is None) or r.discount_pct == pytest.approx(discount), key
        assert r.brand is None and r.review_average is None and r.online_availability is None
        assert r.ingested_at.replace(tzinfo=dt.timezone.utc) == RUN_TS


def test_missing_or_invalid_day_segment_gives_null_dt(spark):
    # Made-up landed paths: legacy layout without dt= and an impossible date.
    rows = [("landing/catalog/2024/01/05/products_20240105.jsonl", 1, "a", 1.0, 1.0, None),
            ("landing/catalog/dt=2024-02-30/products_20240230.jsonl", 2, "b", 1.0, 1.0, None)]
    got = curate_catalog(spark.createDataFrame(rows, PRODUCT_FEED)).collect()
    assert [r.dt for r in got] == [None, None]


@pytest.fixture(scope="module")
def gold_inputs(spark, feed):
    day = dt.date(2025, 1, 2)
    ts = dt.datetime(2025, 1, 2, 10, tzinfo=dt.timezone.utc)
    # Made-up sale lines and stock rows for the worked KPI example.
    sales = spark.createDataFrame([
        ("t1", 1, 1, 1, 80.0, 80.0, ts, ts, day),
        ("t2", 1, 1, 3, 90.0, 270.0, ts, ts, day),
        ("t3", 2, 1, 5, 10.0, 50.0, ts, ts, day),
        ("t4", 3, 2, 2, 0.0, 0.0, ts, ts, day),
        ("t5", 99, 1, 1, 7.0, 7.0, ts, ts, day),
    ], SALES)
    stock = spark.createDataFrame([
        (1, 1, 3, 1, ts, day), (2, 1, 5, 1, ts, day), (4, 1, 9, 0, ts, day),
    ], INVENTORY)
    return sales, curate_catalog(feed, RUN_TS), stock


def test_gold_all_snapshots_reproduces_fan_out(gold_inputs):
    rows = gold_kpis(*gold_inputs, RUN_TS, product_snapshot="all").collect()
    got = sorted((r.sku, r.units_sold, r.revenue, r.avg_unit_price, r.regular_price,
                  None if r.margin_pct is None else round(r.margin_pct, 6),
                  r.stock_on_hand, r.stock_out_rate) for r in rows)
    assert got == [
        (1, 4, 350.0, 85.0, 100.0, -14.285714, 3, 1.0),
        (1, 4, 350.0, 85.0, 120.0, -37.142857, 3, 1.0),
        (2, 5, 50.0, 10.0, 10.0, 0.0, 5, 0.0),
        (3, 2, 0.0, 0.0, 0.0, 0.0, None, 0.0),
        (99, 1, 7.0, 7.0, None, None, None, 0.0),
    ]
    assert sum(r.revenue for r in rows) == pytest.approx(757.0)


def test_gold_latest_keeps_true_revenue(gold_inputs):
    rows = gold_kpis(*gold_inputs, RUN_TS).collect()
    assert sum(r.revenue for r in rows) == pytest.approx(407.0)
    by_sku = {r.sku: r for r in rows}
    assert by_sku[1].regular_price == 120.0
    assert 4 not in by_sku


def test_latest_snapshot_prefers_newest_day(feed):
    rows = {r.sku: r for r in catalog_latest_snapshot(curate_catalog(feed, RUN_TS)).collect()}
    assert rows[1].dt == dt.date(2025, 1, 2) and rows[1].regular_price == 120.0
    assert None not in rows


def test_hash_test_vector(spark):
    from pyspark.sql import functions as F
    got = spark.range(1).select(hash_u32(42, "on_hand", F.lit("2024-01-01"), F.lit(7), F.lit(3))).first()[0]
    assert got == 1010960528


def _page(page, status=200, products=2, total=None, body=None):
    if body is None and status == 200:
        doc = {"currentPage": page, "products": [
            {"sku": 1000 * page + i, "name": f"P{page}-{i}", "regularPrice": 10.0, "salePrice": "9.5",
             "categoryPath": [{"id": "c1", "name": "All"}, {"id": "c2", "name": "Audio"}]}
            for i in range(products)]}
        if total is not None:
            doc["totalPages"] = total
        body = json.dumps(doc)
    return page, status, body


PAGING_CASES = [
    # (pages, max_pages, kept pages, stop reason, stop page)
    ([_page(1, total=2), _page(2, total=2), _page(3, total=2)], 50, [1, 2], "total_pages", 2),
    ([_page(1, total=3), _page(2, status=403, body='{"error": "quota"}'), _page(3, total=3)], 50, [1], "http_error", 2),
    ([_page(1), _page(2, products=0), _page(3)], 50, [1], "empty_page", 2),
    ([_page(1), _page(2), _page(3)], 2, [1, 2], "max_pages", None),
    ([_page(1, status=500, body=None)], 50, [], "http_error", 1),
    ([_page(1), _page(3)], 50, [1], "missing_page", 2),
    ([_page(1), _page(2)], 50, [1, 2], "end_of_input", None),
    ([_page(1), _page(2, body='{"products": [{"sku": 1}')], 50, [1], "bad_body", 2),
]


def test_generator_counts_on_the_worked_catalog(spark, feed):
    from retail_lake.plans.generate import generate_inventory, indexed_pool
    curated = curate_catalog(feed, RUN_TS)
    assert curated.where("sku IS NOT NULL").select("sku").distinct().count() == 6
    assert generate_inventory(curated).count() == 900
    # Pairs with a NULL sale price cannot be sold, so the pool holds six.
    pool = indexed_pool(curated)
    assert sorted(r.pool_index for r in pool.collect()) == list(range(6))
