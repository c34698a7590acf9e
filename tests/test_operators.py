"""Operators against brute-force versions on small made-up rows with NULLs,
ties and repeats, plus plan checks."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from retail_lake.functions.ordering import asc, desc
from retail_lake.functions.timeparts import utc_date, utc_hour
from retail_lake.operators.asof import asof_by_day
from retail_lake.operators.islands import day_runs, missing_days
from retail_lake.operators.pick import first_per_key
from retail_lake.plans.kpis import gold_kpis_query


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)] + [None]
    return [(rnd.choice([1, 2, 3, None]), rnd.choice(["a", "b", None]), rnd.choice([1.0, 2.0, None]),
             rnd.choice(days), i) for i in range(n)]


def _brute_first(rows, key, sort):
    df = pd.DataFrame(rows, columns=["k", "s", "x", "d", "id"])
    out = {}
    for kv, g in df.groupby("k", dropna=False):
        best = sorted(g.to_dict("records"), key=sort)[0]
        out[None if pd.isna(kv) else kv] = best
    return out


def test_first_per_key_aggregate_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, s string, x double, d date, id long")
    got = {r.k: r for r in first_per_key(df, ["k"], [desc("d"), asc("s"), desc("x"), asc("id")]).collect()}

    def sort(r):
        d = r["d"]
        s = r["s"]
        x = r["x"]
        return (pd.isna(d), -(d.toordinal() if not pd.isna(d) else 0), s is None, s or "",
                pd.isna(x), -(x if not pd.isna(x) else 0), r["id"])
    want = _brute_first(rows, "k", sort)
    assert set(got) == set(want)
    for k in want:
        assert got[k].id == want[k]["id"]


def test_descending_text_key_reverses_byte_order(spark):
    from retail_lake.functions.ordering import descending_text
    rnd = random.Random(5)
    # Made-up strings with prefixes, empty text, accents, CJK and control bytes.
    alphabet = ["a", "b", "ab", "", "Z", "\u00e9", "\u65e5\u672c", "\t", "~", "\u00ff"]
    values = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4))) for _ in range(300)})
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.s for r in df.orderBy(descending_text(F.col("s"))).collect()]
    assert got == [r.s for r in df.orderBy(F.col("s").desc()).collect()]


def test_first_per_key_handles_text_descending(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k int, s string, x double, d date, id long")
    got = {r.k: r.id for r in first_per_key(df, ["k"], [desc("s"), asc("id")]).collect()}
    want = _brute_first(rows, "k", lambda r: (r["s"] is None, [-ord(c) for c in (r["s"] or "")], r["id"]))
    assert got == {k: v["id"] for k, v in want.items()}


def test_asof_by_day_matches_brute_force(spark):
    rnd = random.Random(3)
    right = sorted({(rnd.randint(1, 4), dt.date(2024, 1, rnd.randint(1, 20))) for _ in range(25)})
    right_rows = [(k, d, float(i)) for i, (k, d) in enumerate(right)]
    left_rows = [(i, rnd.randint(1, 5), dt.date(2024, 1, rnd.randint(1, 25))) for i in range(200)]
    left = spark.createDataFrame(left_rows, "id int, k int, d date")
    r = spark.createDataFrame(right_rows, "k int, rd date, v double")
    got = {row.id: (row.rd, row.v) for row in asof_by_day(left, r, "k", "d", "rd").collect()}
    want = {}
    for i, k, d in left_rows:
        cands = [(rd, v) for kk, rd, v in right_rows if kk == k and rd <= d]
        if cands:
            want[i] = max(cands)
    assert got == want


def test_day_runs_and_gaps(spark):
    days = [1, 2, 3, 5, 6, 9, 9]
    df = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in days] + [(2, dt.date(2024, 1, 4))],
                               "k int, d date")
    runs = sorted((r.k, r.run_start.day, r.run_end.day, r.days) for r in day_runs(df, ["k"], "d").collect())
    assert runs == [(1, 1, 3, 3), (1, 5, 6, 2), (1, 9, 9, 1), (2, 4, 4, 1)]
    gaps = sorted((r.k, r.d.day) for r in missing_days(df, ["k"], "d").collect())
    assert gaps == [(1, 4), (1, 7), (1, 8)]


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = spark.createDataFrame([(ts,)], "ts timestamp").select(
            utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (r.d, r.h) == (dt.date(2024, 1, 1), 23)


def test_gold_plan_has_no_python_or_cartesian_nodes(spark, sf_small):
    plan = gold_kpis_query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
