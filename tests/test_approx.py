"""Approximate queries against exact answers, within their stated error."""

import math

import pandas as pd

from retail_lake.plans.catalog import approx_price_quantiles, curate_catalog
from retail_lake.plans.sales import approx_distinct_skus_sold, approx_ticket_quantiles
from retail_lake.sources.tables import read_table
from tests.compare import spark_rows


def _rank_ok(values, got, q):
    """``got`` must be a value whose 1-based rank lies within q*n +/- 0.01*n,
    rounded outward."""
    v = sorted(values)
    n = len(v)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(lo <= r <= hi for r in ranks)


def test_price_quantiles_within_rank_error(spark, sf_mid):
    curated = curate_catalog(read_table(spark, sf_mid, "product_feed"))
    got = spark_rows(approx_price_quantiles(curated))
    rows = spark_rows(curated.where("dt IS NOT NULL AND sale_price IS NOT NULL"))
    for r in got.itertuples():
        key = (rows["dt"] == r.dt) & (rows["category"].isna() if pd.isna(r.category) else rows["category"] == r.category)
        values = rows.loc[key, "sale_price"].tolist()
        assert r.n == len(values)
        assert _rank_ok(values, r.p50_sale_price, 0.5) and _rank_ok(values, r.p90_sale_price, 0.9)


def test_ticket_quantiles_within_rank_error(spark, sf_mid):
    sales = read_table(spark, sf_mid, "store_transactions")
    got = spark_rows(approx_ticket_quantiles(sales))
    rows = spark_rows(sales.where("total_price IS NOT NULL"))
    for r in got.itertuples():
        key = rows["store_id"].isna() if pd.isna(r.store_id) else rows["store_id"] == r.store_id
        values = rows.loc[key, "total_price"].tolist()
        assert r.n == len(values)
        assert _rank_ok(values, r.p50_total_price, 0.5) and _rank_ok(values, r.p95_total_price, 0.95)


def test_distinct_skus_within_five_percent(spark, sf_mid):
    from pyspark.sql import functions as F
    sales = read_table(spark, sf_mid, "store_transactions")
    exact = {(r.dt, r.store_id): (r.skus, r.lines) for r in sales.groupBy("dt", "store_id").agg(
        F.count_distinct("sku").alias("skus"), F.count(F.lit(1)).alias("lines")).collect()}
    got = {(r.dt, r.store_id): (r.skus, r.lines) for r in approx_distinct_skus_sold(sales).collect()}
    assert set(got) == set(exact)
    for k, (skus, lines) in got.items():
        e_skus, e_lines = exact[k]
        assert lines == e_lines
        assert skus == e_skus if e_skus < 100 else abs(skus - e_skus) <= 0.05 * e_skus
