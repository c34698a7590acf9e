"""Results worked out by hand, on few rows made up for the test: stock, sales and
supply, and tables that late input is worked into."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_lake.jobs.backfill import backfill_serving_days_job, unfinished_days
from retail_lake.jobs.catalog import DIMENSION, merge_dimension
from retail_lake.jobs.facts import STORED_FACTS, load_sales_facts_job, sales_facts
from retail_lake.plans import catalog
from retail_lake.plans.anomalies import sales_anomalies
from retail_lake.plans.feed_types import validate_feed_types
from retail_lake.plans.inventory import sell_out_times, stock_reconciliation
from retail_lake.plans.kpis import gold_kpis
from retail_lake.plans.promotions import promotion_uplift
from retail_lake.schemas import INVENTORY, PRODUCTS, SALES, SERVING_KPIS
from retail_lake.sinks.partitioned import overwrite_partitions

MIDNIGHT = dt.datetime(2024, 1, 1)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def sale_rows(spark, rows):
    """``(day, sku, store, quantity[, message, delivery, hour])`` as sale lines at a price of 2."""
    filled = []
    for i, row in enumerate(rows):
        d, sku, store, quantity, message, delivery, hour = (*row, *(None, 0, 12)[len(row) - 4:])
        filled.append((message or f"m{i}", sku, store, quantity, 2.0, 2.0 * quantity,
                       MIDNIGHT + dt.timedelta(days=d - 1, hours=hour) if hour is not None else None,
                       MIDNIGHT + dt.timedelta(days=d, hours=delivery), day(d)))
    return spark.createDataFrame(filled, SALES)


def stock_rows(spark, rows):
    """``(day, sku, store, on_hand[, reserved, load])`` as stock snapshots."""
    filled = [(*row, *(0, 0)[len(row) - 4:]) for row in rows]
    return spark.createDataFrame([(sku, store, on_hand, reserved, MIDNIGHT + dt.timedelta(days=d, hours=load), day(d))
                                  for d, sku, store, on_hand, reserved, load in filled], INVENTORY)


def product_rows(spark, rows):
    """``(day, sku, regular_price, sale_price[, category])`` as curated products."""
    filled = [(*row, *("toys",)[len(row) - 4:]) for row in rows]
    return spark.createDataFrame([(sku, f"product {sku}", None, regular, sale, None, category, None, None, None, MIDNIGHT, day(d))
                                  for d, sku, regular, sale, category in filled], PRODUCTS)


def result(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_stock_is_reconciled_over_gaps(spark):
    stock = stock_rows(spark, [(1, 7, 1, 50), (1, 7, 1, 10, 0, 1), (2, 7, 1, None), (5, 7, 1, 12), (6, 7, 1, 3), (7, 7, 1, 3),
                               (3, None, 1, 9), (5, 7, 2, 4)])
    sales = sale_rows(spark, [(1, 7, 1, 99), (2, 7, 1, 3), (4, 7, 1, 2, "again", 0), (4, 7, 1, 2, "again", 5), (5, 7, 1, -1),
                              (6, 7, 1, 4), (8, 7, 1, 50), (5, 7, 2, 1), (5, None, 1, 8), (5, 7, None, 8)])
    found = result(stock_reconciliation(stock, sales))
    assert found == [(7, 1, day(5), day(1), 10, 12, 4, 6, 0), (7, 1, day(6), day(5), 12, 3, 4, 0, 5), (7, 1, day(7), day(6), 3, 3, 0, 0, 0)]
    assert all(opening - sold + received - missing == closing for *_, opening, closing, sold, received, missing in found)


def test_sell_out_is_the_first_moment_the_opening_stock_is_gone(spark):
    stock = stock_rows(spark, [(1, 7, 1, 5), (2, 7, 1, 0), (3, 7, 1, 2), (1, 8, 1, 3)])
    sales = sale_rows(spark, [(2, 7, 1, 3, "a", 0, 9), (2, 7, 1, 3, "a", 4, 9), (2, 7, 1, 1, None, 0, 10), (2, 7, 1, 1, None, 0, 10),
                              (2, 7, 1, -4, None, 0, 11), (2, 7, 1, 2, None, 0, 12), (3, 7, 1, 9), (4, 7, 1, 5, None, 0, None),
                              (2, 8, 1, 2, None, 0, 9), (2, 8, 1, -1, None, 0, 10), (2, 8, 1, 1, None, 0, 11)])
    assert result(sell_out_times(stock, sales)) == [(day(2), 7, 1, 5, MIDNIGHT + dt.timedelta(days=1, hours=10), -2)]


def test_promotion_is_compared_with_days_without_one(spark):
    prices = product_rows(spark, [(1, 7, 10.0, 10.0), (5, 7, 10.0, 8.0), (6, 7, 10.0, 8.0), (8, 7, 10.0, None), (10, 7, 10.0, 8.0),
                                  (12, 7, 10.0, 7.0), (2, 8, 5.0, 4.0), (40, 7, 10.0, 1.0)])
    sales = sale_rows(spark, [(2, 7, 1, 4), (4, 7, 2, 4), (5, 7, 1, 6), (7, 7, 1, 3), (9, 7, 1, 4), (13, 7, 1, 2), (14, None, 1, 50)])
    assert result(promotion_uplift(sales, prices), "sku", "start_dt", "end_dt", "days", "sale_price", "units", "revenue", "baseline", "uplift_pct") == [
        (7, day(10), day(11), 2, 8.0, 0, 0.0, 2.0, -100.0),   # 12 units on days 1-4, 8 and 9
        (7, day(12), day(14), 3, 7.0, 2, 4.0, 2.0, pytest.approx(-200 / 3)),
        (7, day(5), day(7), 3, 8.0, 9, 18.0, 2.0, 50.0),
        (8, day(2), day(14), 13, 4.0, 0, 0.0, None, None)]


def test_a_silent_store_shows_as_a_drop(spark):
    products = product_rows(spark, [(1, 7, 5.0, 5.0), (1, 8, 5.0, 5.0, None)])
    steady = [(d, 7, 1, 3) for d in range(1, 30)] + [(d, 8, 2, 1 + d % 2) for d in range(1, 32)]
    found = result(sales_anomalies(sale_rows(spark, [*steady, (31, 8, 2, 9)]), products))
    assert found == [(day(30), 1, "toys", 0, 3.0, 0.0, "drop"), (day(31), 1, "toys", 0, pytest.approx(81 / 28), pytest.approx(0.5567, abs=1e-4), "drop"),
                     (day(31), 2, None, 11, 1.5, 0.5, "spike")]


def forecast_rows(spark, pairs):
    """``(sku, store, available, daily units)`` as a week's forecast."""
    rows = []
    for sku, store, available, days in pairs:
        week = sum(days)
        short = max(0, -(-(week - (available or 0)) // 1))
        rows += [(sku, store, day(i + 1), float(u), float(week), available, int(short)) for i, u in enumerate(days)]
    return spark.createDataFrame(rows, "sku long, store_id int, dt date, forecast_units double, week_units double, available int, reorder_units long")


def test_feed_values_must_have_the_right_kind(spark):
    # Bodies made up for the test, with one product per odd value.
    good = '{"sku": 7.0, "name": "x", "regularPrice": "12.5", "salePrice": null, "categoryPath": []}'
    bad = ['{"sku": "7.5", "name": {"first": "x"}, "regularPrice": "12.5d", "salePrice": "NaN", "categoryPath": {}}',
           '{"sku": 9223372036854775808, "name": ["x"], "regularPrice": " 1", "salePrice": true, "categoryPath": "[]"}',
           '"{}"', "null", "[]", "{}"]
    pages = spark.createDataFrame(
        [(1, 1, 200, f'{{"products": [{good}, {", ".join(bad)}]}}'), (1, 1, 500, f'{{"products": [{good}]}}'), (1, 2, 200, '{"products": [{'),
         (1, 2, 200, None), (2, 1, 200, '{"products": []}'), (2, 1, 200, f'[{good}]')], "feed_id long, attempt int, http_status int, body string"
    ).withColumn("run_date", F.lit(day(1)))
    rules = ["product_type", "sku_type", "regular_price_type", "sale_price_type", "name_type", "category_path_type"]
    found = {(r.batch_id, r.rule): (r.rows, r.failed, r.success) for r in validate_feed_types(pages).collect()}
    assert found == {**{("1/2024-01-01/1", rule): (7, 3 if rule == "product_type" else 2, False) for rule in rules},
                     **{(run, rule): (0, 0, True) for run in ("1/2024-01-01/2", "2/2024-01-01/1") for rule in rules}}


@pytest.mark.parametrize("order", [(1, 2, 5, 6, 3), (6, 3, 1, 5, 2), (3, 3, 2, 6, 5, 1, 2)])
def test_late_days_are_spliced_into_the_dimension(spark, tmp_path, order):
    rows = {d: (d, 7, 10.0, 20.0 if d == 3 else 10.0) for d in (1, 2, 3, 5, 6)}
    path = str(tmp_path / "dimension")
    for d in order:
        changes = merge_dimension(spark, product_rows(spark, [rows[d], (d, 8, 1.0, 1.0)]), path)
    stored = spark.read.schema(DIMENSION).parquet(path)
    everything = product_rows(spark, [*rows.values(), *((d, 8, 1.0, 1.0) for d in rows)])
    assert result(stored) == result(catalog.catalog_history_scd2(everything), *DIMENSION.fieldNames())
    assert [r.valid_from for r in stored.where("is_current and sku = 7").collect()] == [day(5)]
    if order[-1] == 3:
        assert result(changes, "change", "valid_from", "valid_to") == [
            ("added", day(1), day(3)), ("added", day(3), day(5)), ("added", day(5), None), ("removed", day(1), None)]
    assert merge_dimension(spark, product_rows(spark, [rows[3]]), path).count() == 0


def test_facts_end_the_same_in_any_order_of_runs(spark, tmp_path):
    sales = sale_rows(spark, [(1, 7, 1, 1), (3, 7, 1, 2, "twice", 0), (3, 7, 1, 5, "twice", 9), (4, 7, 1, 1), (1, 9, 1, 1), (4, None, None, -1)])
    early = product_rows(spark, [(2, 7, 10.0, 9.0)])
    full = product_rows(spark, [(2, 7, 10.0, 9.0), (1, 7, 8.0, 8.0), (4, 7, 12.0, 9.0)])
    want = result(sales_facts(sales, catalog.catalog_history_scd2(full)))
    path = str(tmp_path / "facts")
    load_sales_facts_job(spark, sales.where(F.hour("ingested_at") == 9), catalog.catalog_history_scd2(early), path)
    load_sales_facts_job(spark, sales, catalog.catalog_history_scd2(early), path)
    assert load_sales_facts_job(spark, sales.limit(0), catalog.catalog_history_scd2(full), path).rows == 4  # days 1 and 4
    stored = spark.read.schema(STORED_FACTS).parquet(path)
    assert result(stored, *STORED_FACTS.fieldNames()) == want
    assert load_sales_facts_job(spark, sales, catalog.catalog_history_scd2(full), path).rows == 0
    assert {(r.dt.day, r.quantity): (r.product_from and r.product_from.day, r.list_value) for r in stored.where("sku = 7").collect()} == {
        (1, 1): (1, 8.0), (3, 2): (2, 20.0), (4, 1): (4, 12.0)}


def test_backfill_repairs_a_stopped_run(spark, tmp_path, monkeypatch):
    import retail_lake.jobs.backfill as backfill
    sales, products = sale_rows(spark, [(d, 7, 1, d) for d in (1, 2, 3, 5)]), product_rows(spark, [(1, 7, 5.0, 5.0)])
    stock, at = stock_rows(spark, [(2, 7, 1, 9)]), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    serving, state = str(tmp_path / "serving"), str(tmp_path / "state")
    old = spark.createDataFrame([(day(d), sku, 1, "old") for d in (1, 2, 3, 4) for sku in (7, 7, 8)], "dt date, sku long, store_id int, source_file string")
    old = spark.createDataFrame([], SERVING_KPIS).unionByName(old, allowMissingColumns=True)
    overwrite_partitions(old, serving, SERVING_KPIS)
    run = lambda a, b: backfill_serving_days_job(spark, sales, products, stock, serving, state, day(a), day(b), at)

    def stop_midway(rows, path, schema):
        overwrite_partitions(rows.where(F.col("dt") == day(2)).limit(0), path, schema)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(backfill, "overwrite_partitions", stop_midway)
        with pytest.raises(RuntimeError):
            run(2, 4)
    assert {r.dt for r in unfinished_days(spark, state).collect()} == {day(2), day(3)}
    run(5, 6)
    rows = spark.read.schema(SERVING_KPIS).parquet(serving)
    assert result(rows.groupBy("dt").agg(F.count("*"), F.sum("units_sold"), F.count_if(F.expr("source_file = 'old'")))) == [
        (day(1), 3, None, 3), (day(2), 1, 2, 0), (day(3), 1, 3, 0), (day(4), 3, None, 3), (day(5), 1, 5, 0)]
    assert unfinished_days(spark, state).count() == 0
    assert spark.read.parquet(f"{state}/checks").select("batch_id").distinct().count() == 2
    want = gold_kpis(sales, products, stock, at).where(F.col("dt") == day(2))
    assert result(rows.where(F.col("dt") == day(2)), *want.columns) == result(want)
