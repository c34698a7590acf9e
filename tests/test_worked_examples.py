"""Results worked out by hand on a few rows made up for the test."""

import datetime as dt

from retail_lake.plans.inventory import days_of_cover
from retail_lake.plans.marts import weekly_category_growth


def test_days_of_cover_counts_seven_days_and_returns(spark):
    day, at = lambda d: dt.date(2024, 1, d), dt.datetime(2024, 2, 1)
    stock = spark.createDataFrame(
        [(1, 1, 22, 2, at, day(8)), (1, 1, 10, 0, at, day(20)), (1, None, 5, 0, at, day(8)), (2, 1, None, 0, at, day(8))],
        "sku long, store_id int, stock_on_hand int, stock_reserved int, ingested_at timestamp, dt date")
    sales = spark.createDataFrame(
        [(1, 1, 100, day(1)), (1, 1, 8, day(2)), (1, 1, -1, day(5)), (1, 1, 7, day(8)), (1, 1, 50, day(9)),
         (1, None, 3, day(8)), (2, 1, 7, day(8))], "sku long, store_id int, quantity int, dt date")
    got = {(r.sku, r.store_id, r.dt.day): (r.available, r.units_7d, r.days_of_cover)
           for r in days_of_cover(stock, sales).collect()}
    assert got == {(1, 1, 8): (20, 14, 10.0), (1, 1, 20): (10, 0, None), (1, None, 8): (5, 0, None), (2, 1, 8): (None, 7, None)}


def test_weekly_growth_compares_with_the_week_before_only(spark):
    gold = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "toys", 60.0), (dt.date(2024, 1, 7), "toys", 40.0), (dt.date(2024, 1, 8), "toys", 150.0),
         (dt.date(2024, 1, 22), "toys", 10.0), (dt.date(2024, 1, 3), None, 20.0), (dt.date(2024, 1, 10), None, 10.0),
         (dt.date(2024, 1, 1), "pens", -5.0), (dt.date(2024, 1, 8), "pens", 5.0)], "dt date, category string, revenue double")
    got = {(r.category, r.week.day): (r.revenue, r.prev_revenue, r.growth_pct) for r in weekly_category_growth(gold).collect()}
    assert got == {("toys", 1): (100.0, None, None), ("toys", 8): (150.0, 100.0, 50.0), ("toys", 22): (10.0, None, None),
                   (None, 1): (20.0, None, None), (None, 8): (10.0, 20.0, -50.0),
                   ("pens", 1): (-5.0, None, None), ("pens", 8): (5.0, -5.0, None)}
