"""Streaming jobs: final results against the batch plans or brute force,
across several micro-batches and a restart."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from retail_lake.schemas import SALES
from retail_lake.sources.tables import read_table

UTC = dt.timezone.utc


def _sorted(df):
    return sorted(map(lambda r: tuple(round(x, 6) if isinstance(x, float) else x for r2 in [r] for x in r2),
                      df.collect()), key=repr)


def _land_in_arrival_order(df, folder, parts):
    """Write ``df`` as ``parts`` files ordered by arrival, one per call, so a
    stream with one file per trigger sees them in order."""
    ordered = df.orderBy("ingested_at").collect()
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _brute_dedup(rows, horizon=dt.timedelta(hours=48)):
    last, out = {}, []
    for r in sorted(rows, key=lambda r: r[7]):
        tid, at = r[0], r[7]
        if tid not in last or at - last[tid] > horizon:
            out.append(r)
            last[tid] = at
    return out


def test_stage_file_stream_loads_each_file_once(spark, sf_small, tmp_path):
    from retail_lake.streaming.serving import STAGED_FILE, start_load_stage_files
    stage = read_table(spark, sf_small, "kpi_stage")
    files = sorted(r.stage_file for r in stage.select("stage_file").distinct().collect())[:3]
    stage_dir, serving = tmp_path / "stage", str(tmp_path / "serving")

    def land(i):
        rows = stage.where(F.col("stage_file") == files[i]).select(*STAGED_FILE.fieldNames())
        rows.coalesce(1).write.parquet(str(stage_dir / f"f{i}"))
        return rows.count()

    run_ts = dt.datetime(2024, 3, 1, tzinfo=UTC)
    expect = land(0) + land(1)
    start_load_stage_files(spark, str(stage_dir), serving, str(tmp_path / "ck"), run_ts).awaitTermination()
    assert spark.read.parquet(serving).count() == expect
    expect += land(2)
    start_load_stage_files(spark, str(stage_dir), serving, str(tmp_path / "ck"), run_ts).awaitTermination()
    assert spark.read.parquet(serving).count() == expect
    # A fresh checkpoint over the same folder finds every file already loaded.
    start_load_stage_files(spark, str(stage_dir), serving, str(tmp_path / "ck2"), run_ts).awaitTermination()
    assert spark.read.parquet(serving).count() == expect
    assert spark.read.parquet(serving).select("source_file").distinct().count() == 3


def test_dedup_statement_walks_chains_like_the_brute_force(spark, tmp_path):
    import duckdb

    from retail_lake.streaming.queries import STREAM_DEDUP_TRANSACTIONS_SQL
    base = dt.datetime(2024, 1, 1, 9, tzinfo=UTC)
    day = dt.date(2024, 1, 1)
    # Made-up redelivery chains, as in the stream test above.
    offsets = {"a": [0, 1, 47, 49, 100], "b": [0, 0, 5], "c": [0, 30, 60, 90, 120], "e": [0, 48, 96.5]}
    rows = [(tid, 1, 1, 1, 2.0, 2.0, base, base + dt.timedelta(hours=h), day)
            for tid, hours in offsets.items() for h in hours]
    path = tmp_path / "store_transactions.parquet"
    spark.createDataFrame(rows, SALES).toPandas().to_parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW store_transactions AS SELECT * FROM read_parquet('{path}')")
    got = sorted((r[0], r[7].astimezone(UTC)) for r in con.sql(STREAM_DEDUP_TRANSACTIONS_SQL).fetchall())
    want = sorted((r[0], r[7]) for r in _brute_dedup(rows))
    assert got == want
