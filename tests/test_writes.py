"""Table write semantics: partition replacement, conforming, loads, merges,
landing and the quality gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_lake.jobs.catalog import DIMENSION, curate_catalog_job, merge_dimension_job
from retail_lake.jobs.ingest import EmptyLandingError, land_pages_job, read_landed, write_landed
from retail_lake.jobs.kpis import incremental_gold_refresh_job
from retail_lake.jobs.serving import (
    load_new_stage_files_job, load_to_serving_job, merge_kpi_updates_job, replace_day_partitions_job,
)
from retail_lake.plans.catalog import catalog_history_scd2, curate_catalog
from retail_lake.schemas import GOLD_KPIS, LANDED_PRODUCTS, SERVING_KPIS, conform, conform_by_name
from retail_lake.sinks.partitioned import overwrite_partitions
from retail_lake.sources.tables import read_table

RUN_TS = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path)


def test_overwrite_replaces_only_present_days(spark, out):
    schema = "k int, dt date"
    d = [dt.date(2024, 1, i) for i in (1, 2, 3)]
    first = spark.createDataFrame([(1, d[0]), (2, d[1])], schema)
    overwrite_partitions(first, out, first.schema)
    second = spark.createDataFrame([(20, d[1]), (30, d[2])], schema)
    report = overwrite_partitions(second, out, second.schema)
    got = sorted((r.k, r.dt) for r in spark.read.parquet(out).collect())
    assert got == [(1, d[0]), (20, d[1]), (30, d[2])]
    assert report.rows == 2
    overwrite_partitions(spark.createDataFrame([], schema), out, second.schema)
    assert spark.read.parquet(out).count() == 3


def test_conform_reorders_and_narrows(spark):
    cols = [f.name for f in GOLD_KPIS.fields]
    row = spark.range(1).select(*[F.lit(None).alias(c) for c in reversed(cols)]).withColumn(
        "units_sold", F.lit(7).cast("long"))
    got = conform(row, GOLD_KPIS)
    assert got.columns == cols and dict(got.dtypes)["units_sold"] == "int"
    too_big = row.withColumn("units_sold", F.lit(2**40).cast("long"))
    with pytest.raises(Exception, match="out of range"):
        conform(too_big, GOLD_KPIS).collect()
    with pytest.raises(ValueError):
        conform(row.drop("revenue"), GOLD_KPIS)


def test_conform_by_name_ignores_case(spark):
    df = spark.range(1).select(F.lit(5).cast("long").alias("UNITS_SOLD"), F.lit("x").alias("extra"),
                               F.lit(1.5).alias("Revenue"))
    got = conform_by_name(df, SERVING_KPIS).first()
    assert got.units_sold == 5 and got.revenue == 1.5 and got.sku is None
    assert "extra" not in conform_by_name(df, SERVING_KPIS).columns


def test_curate_job_counts_and_keeps_other_days(spark, sf_small, out):
    feed = read_table(spark, sf_small, "product_feed")
    report = curate_catalog_job(feed, out, RUN_TS)
    assert report.rows == feed.count()
    again = curate_catalog_job(feed.where(F.col("source_path").contains("dt=2024-01-01")), out, RUN_TS)
    assert spark.read.parquet(out).count() == feed.count()
    assert again.rows == feed.where(F.col("source_path").contains("dt=2024-01-01")).count()


def test_serving_loads(spark, sf_small, tmp_path):
    stage = read_table(spark, sf_small, "kpi_stage")
    facts = read_table(spark, sf_small, "kpi_facts")
    serving = str(tmp_path / "serving")
    facts.write.partitionBy("dt").parquet(serving)
    first = load_new_stage_files_job(spark, stage, serving, RUN_TS)
    new_files = stage.join(facts.select(F.col("source_file").alias("stage_file")).distinct(),
                           "stage_file", "left_anti").count()
    assert first.rows == new_files
    assert load_new_stage_files_job(spark, stage, serving, RUN_TS).rows == 0
    total = spark.read.parquet(serving).count()
    assert total == facts.count() + new_files
    plain = str(tmp_path / "plain")
    assert load_to_serving_job(stage, plain, RUN_TS).rows == stage.count()


def test_merge_is_idempotent(spark, sf_small, tmp_path):
    stage = read_table(spark, sf_small, "kpi_stage")
    facts = read_table(spark, sf_small, "kpi_facts")
    serving = str(tmp_path / "serving")
    facts.write.partitionBy("dt").parquet(serving)
    merge_kpi_updates_job(spark, stage, serving, RUN_TS)
    once = sorted(map(tuple, spark.read.schema(SERVING_KPIS).parquet(serving).collect()), key=repr)
    merge_kpi_updates_job(spark, stage, serving, RUN_TS)
    twice = sorted(map(tuple, spark.read.schema(SERVING_KPIS).parquet(serving).collect()), key=repr)
    assert once == twice
    keys = spark.read.parquet(serving).join(
        stage.select("dt", "sku", "store_id").distinct(), ["dt", "sku", "store_id"], "left_semi")
    assert keys.groupBy("dt", "sku", "store_id").count().where("count > 1").count() == 0


def test_replace_days_keeps_other_days(spark, sf_small, tmp_path):
    stage = read_table(spark, sf_small, "kpi_stage")
    facts = read_table(spark, sf_small, "kpi_facts")
    serving = str(tmp_path / "serving")
    facts.write.partitionBy("dt").parquet(serving)
    run_date = dt.date(2024, 2, 20)
    batch = stage.where(F.col("stage_file").contains("run_date=2024-02-20"))
    replace_day_partitions_job(spark, stage, serving, run_date, RUN_TS)
    after = spark.read.schema(SERVING_KPIS).parquet(serving)
    days = [r.dt for r in batch.select("dt").distinct().collect()]
    assert after.where(~F.col("dt").isin(days)).count() == facts.where(~F.col("dt").isin(days)).count()
    assert after.where(F.col("dt").isin(days)).count() == batch.count()
    replace_day_partitions_job(spark, stage, serving, dt.date(1999, 1, 1), RUN_TS)
    assert spark.read.parquet(serving).count() == after.count()


def test_incremental_refresh_stores_watermark(spark, sf_small, tmp_path):
    sales = read_table(spark, sf_small, "store_transactions")
    curated = curate_catalog(read_table(spark, sf_small, "product_feed"))
    stock = read_table(spark, sf_small, "store_stock")
    table, state = str(tmp_path / "gold"), str(tmp_path / "state")
    first = incremental_gold_refresh_job(spark, sales, curated, stock, table, state, RUN_TS)
    assert first.rows > 0
    second = incremental_gold_refresh_job(spark, sales, curated, stock, table, state, RUN_TS)
    assert second.rows == 0


def test_landing_job_and_reread(spark, sf_small, tmp_path):
    pages = read_table(spark, sf_small, "feed_pages")
    landing, runs = str(tmp_path / "landing"), str(tmp_path / "runs")
    report = land_pages_job(spark, pages, landing, runs)
    assert report.records > 0
    landed = read_landed(spark, landing)
    assert landed.count() == report.records
    assert curate_catalog(landed).where("dt IS NULL").count() == 0
    again = land_pages_job(spark, pages, landing, runs)
    assert read_landed(spark, landing).count() == again.records
    with pytest.raises(EmptyLandingError):
        write_landed(spark.createDataFrame([], LANDED_PRODUCTS), landing)


def test_dimension_merge_matches_full_build_and_reruns_clean(spark, sf_small, tmp_path):
    curated = curate_catalog(read_table(spark, sf_small, "product_feed"))
    days = sorted(r.dt for r in curated.where("dt IS NOT NULL").select("dt").distinct().collect())
    cut = days[len(days) // 2]
    dim = str(tmp_path / "dim")
    merge_dimension_job(spark, curated.where(F.col("dt") <= cut), dim)
    merge_dimension_job(spark, curated.where(F.col("dt") > cut), dim)
    rerun = merge_dimension_job(spark, curated.where(F.col("dt") > cut), dim)
    assert rerun["closed_appended"] == 0
    got = sorted(map(tuple, spark.read.schema(DIMENSION).parquet(dim).collect()), key=repr)
    want = sorted(map(tuple, catalog_history_scd2(curated).select(*DIMENSION.fieldNames()).collect()), key=repr)
    assert got == want


def test_landed_read_prunes_days(spark, sf_small, tmp_path):
    pages = read_table(spark, sf_small, "feed_pages")
    landing = str(tmp_path / "landing")
    land_pages_job(spark, pages, landing, str(tmp_path / "runs"))
    days = sorted(r.dt for r in spark.read.json(landing).select("dt").distinct().collect())
    one = read_landed(spark, landing, start=days[-1], end=days[-1])
    assert one.count() == spark.read.json(landing).where(F.col("dt") == days[-1]).count()
    scan = [line for line in one._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan json" in line][0]
    assert "PartitionFilters: [isnotnull(dt" in scan and f"(dt#" in scan
    inferred = read_landed(spark, landing, infer_schema=True)
    assert dict(inferred.dtypes)["sku"] == "bigint" and inferred.count() == read_landed(spark, landing).count()


def test_restart_completes_a_half_loaded_file(spark, sf_small, tmp_path):
    stage = read_table(spark, sf_small, "kpi_stage")
    serving = str(tmp_path / "serving")
    load_new_stage_files_job(spark, stage, str(tmp_path / "whole"), RUN_TS)
    whole = spark.read.schema(SERVING_KPIS).parquet(str(tmp_path / "whole"))
    whole.where("sku % 3 = 0").write.partitionBy("dt").parquet(serving)  # what a stopped run had written
    load_new_stage_files_job(spark, stage, serving, RUN_TS)
    loaded = spark.read.schema(SERVING_KPIS).parquet(serving)
    assert loaded.count() == stage.count() and loaded.exceptAll(whole).isEmpty()


def test_merging_again_later_rewrites_nothing(spark, sf_small, tmp_path):
    stage = read_table(spark, sf_small, "kpi_stage")
    serving = str(tmp_path / "serving")
    assert merge_kpi_updates_job(spark, stage, serving, RUN_TS).rows > 0
    assert merge_kpi_updates_job(spark, stage, serving, RUN_TS + dt.timedelta(days=1)).rows == 0
