"""Write jobs not covered elsewhere: quarantine split, generators, dedupe and
the touched-days snapshot rewrite."""

import datetime as dt

from pyspark.sql import functions as F

from retail_lake.jobs.catalog import (
    QUARANTINE, curate_new_files_job, curate_with_quarantine_job, read_curated_runs,
)
from retail_lake.jobs.generate import generate_inventory_job, generate_sales_job
from retail_lake.jobs.inventory import SNAPSHOTS, latest_inventory_job
from retail_lake.jobs.sales import DEDUPED_SALES, dedupe_transactions_job
from retail_lake.plans.catalog import curate_catalog
from retail_lake.schemas import INVENTORY, PRODUCTS, SALES
from retail_lake.sources.tables import read_table

RUN_TS = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_quarantine_split_holds_every_row_once(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "product_feed")
    good, bad = curate_with_quarantine_job(feed, str(tmp_path / "p"), str(tmp_path / "q"), RUN_TS)
    assert good.rows + bad.rows == feed.count()
    q = spark.read.schema(QUARANTINE).parquet(str(tmp_path / "q"))
    assert q.where(F.size("failed_rules") == 0).count() == 0
    p = spark.read.schema(PRODUCTS).parquet(str(tmp_path / "p"))
    assert p.where("sku IS NULL OR dt IS NULL OR NOT regular_price > 0").count() == 0


def test_corrected_day_leaves_quarantine(spark, tmp_path):
    schema = "source_path string, sku long, name string, regularPrice double, salePrice double, categoryPath array<struct<name string>>"
    paths = str(tmp_path / "p"), str(tmp_path / "q")

    def run(*prices):
        rows = [(f"raw/dt=2024-01-0{i + 1}/a.json", i, "pen", p, p, None) for i, p in enumerate(prices)]
        curate_with_quarantine_job(spark.createDataFrame(rows, schema), *paths, RUN_TS)
        return [sorted(r.sku for r in spark.read.schema(s).parquet(p).collect())
                for p, s in zip(paths, (PRODUCTS, QUARANTINE))]

    assert run(5.0, -1.0) == [[0], [1]]
    assert run(5.0, 4.0) == [[0, 1], []]
    assert run(-5.0) == [[1], [0]]


def test_new_files_are_curated_once_across_restarts(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "product_feed")
    table, state = str(tmp_path / "p"), str(tmp_path / "s")
    curate_new_files_job(feed.where("xxhash64(source_path) % 3 = 0"), table, state, RUN_TS)
    # A run that stopped before its end: its rows and file list are there, its mark is not.
    for path, partitions in ((table, ("dt", "run")), (f"{state}/files", ("run",))):
        (spark.read.parquet(path).withColumn("run", F.lit("run-stopped"))
         .write.mode("append").partitionBy(*partitions).parquet(path))
    assert curate_new_files_job(feed, table, state, RUN_TS).rows > 0
    assert _rows(read_curated_runs(spark, table, state)) == _rows(curate_catalog(feed, RUN_TS).select(*PRODUCTS.fieldNames()))
    files = sorted(map(str, tmp_path.rglob("*.parquet")))
    assert curate_new_files_job(feed, table, state, RUN_TS).rows == 0
    assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files


def test_generator_writes_replace_only_generated_days(spark, sf_small, tmp_path):
    curated = curate_catalog(read_table(spark, sf_small, "product_feed"))
    inv_path, sales_path = str(tmp_path / "inv"), str(tmp_path / "sales")
    generate_inventory_job(curated, inv_path, RUN_TS, as_of=dt.date(2024, 2, 10), days=5)
    later = generate_inventory_job(curated, inv_path, RUN_TS, as_of=dt.date(2024, 2, 12), days=5)
    days = sorted(r.dt for r in spark.read.schema(INVENTORY).parquet(inv_path).select("dt").distinct().collect())
    assert days == [dt.date(2024, 2, d) for d in range(6, 13)]
    assert later.rows == spark.read.parquet(inv_path).where(F.col("dt") >= dt.date(2024, 2, 8)).count()
    first = generate_sales_job(curated, sales_path, RUN_TS, days=3, per_day=20)
    again = generate_sales_job(curated, sales_path, RUN_TS, days=3, per_day=20)
    assert first.rows == again.rows == 60
    assert spark.read.schema(SALES).parquet(sales_path).count() == 60


def test_dedupe_job_rerun_changes_nothing(spark, sf_small, tmp_path):
    sales = read_table(spark, sf_small, "store_transactions")
    out = str(tmp_path / "d")
    dedupe_transactions_job(sales, out)
    once = _rows(spark.read.schema(DEDUPED_SALES).parquet(out))
    dedupe_transactions_job(sales, out)
    assert _rows(spark.read.schema(DEDUPED_SALES).parquet(out)) == once
    assert len(once) == sales.select("transaction_id").distinct().count()


def test_snapshot_rewrite_touches_only_new_days(spark, sf_small, tmp_path):
    stock = read_table(spark, sf_small, "store_stock")
    out = str(tmp_path / "s")
    latest_inventory_job(stock, out)
    before = spark.read.schema(SNAPSHOTS).parquet(out).count()
    mark = stock.agg(F.max("ingested_at")).first()[0] - dt.timedelta(days=3)
    report = latest_inventory_job(stock, out, arrived_after=mark)
    touched = stock.where(F.col("ingested_at") > F.lit(mark)).select("dt").distinct().count()
    written_days = spark.read.schema(SNAPSHOTS).parquet(out).join(
        stock.where(F.col("ingested_at") > F.lit(mark)).select("dt").distinct(), "dt", "left_semi")
    assert report.rows == written_days.count() and touched > 0
    assert spark.read.schema(SNAPSHOTS).parquet(out).count() == before
