"""Property tests of the operators on small generated frames (NULLs, ties,
repeats) against plain-Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_lake.functions.ordering import asc, desc
from retail_lake.operators.asof import asof_by_day
from retail_lake.operators.islands import day_runs, missing_days
from retail_lake.operators.pick import first_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 3))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "ab", "b", "é"]))
nums = st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.0, 3.25]))
days = st.one_of(st.none(), st.integers(0, 6).map(lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)))


def _order_key(row, order):
    parts = []
    for column, descending in order:
        v = row[column]
        parts.append(v is None)
        if v is None:
            parts.append(0)
        elif isinstance(v, str):
            b = v.encode()
            parts.append(tuple(255 - x for x in b) + (256,) if descending else tuple(b))
        elif isinstance(v, dt.date):
            parts.append(-v.toordinal() if descending else v.toordinal())
        else:
            parts.append(-v if descending else v)
    return tuple(parts)


@SETTINGS
@given(st.lists(st.tuples(keys, texts, nums, days), min_size=0, max_size=25),
       st.lists(st.tuples(st.sampled_from(["s", "x", "d"]), st.booleans()), min_size=1, max_size=3, unique_by=lambda t: t[0]))
def test_first_per_key_is_the_brute_force_first(spark, rows, order):
    data = [dict(k=k, s=s, x=x, d=d, id=i) for i, (k, s, x, d) in enumerate(rows)]
    df = spark.createDataFrame([(r["k"], r["s"], r["x"], r["d"], r["id"]) for r in data],
                               "k int, s string, x double, d date, id long")
    spec = [desc(c) if down else asc(c) for c, down in order] + [asc("id")]
    got = {r.k: r.id for r in first_per_key(df, ["k"], spec).collect()}
    want = {}
    for r in sorted(data, key=lambda r: _order_key(r, order + [("id", False)])):
        want.setdefault(r["k"], r["id"])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=0, max_size=20),
       st.lists(st.tuples(st.integers(0, 3), st.integers(0, 12)), min_size=0, max_size=30))
def test_asof_is_the_latest_row_on_or_before(spark, listings, lines):
    base = dt.date(2024, 1, 1)
    right = {(k, d): float(i) for i, (k, d) in enumerate(listings)}
    r = spark.createDataFrame([(k, base + dt.timedelta(days=d), v) for (k, d), v in right.items()],
                              "k int, rd date, v double")
    left = spark.createDataFrame([(i, k, base + dt.timedelta(days=d)) for i, (k, d) in enumerate(lines)],
                                 "id int, k int, d date")
    got = {row.id: row.v for row in asof_by_day(left, r, "k", "d", "rd").collect()}
    want = {}
    for i, (k, d) in enumerate(lines):
        cands = [(rd, v) for (kk, rd), v in right.items() if kk == k and rd <= d]
        if cands:
            want[i] = max(cands)[1]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 15)), min_size=0, max_size=30))
def test_runs_and_gaps_partition_the_span(spark, rows):
    base = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(days=d)) for k, d in rows], "k int, d date")
    runs = day_runs(df, ["k"], "d").collect()
    gaps = missing_days(df, ["k"], "d").collect()
    by_key = {}
    for k, d in rows:
        by_key.setdefault(k, set()).add(d)
    for k, present in by_key.items():
        covered = set()
        for r in runs:
            if r.k == k:
                span = {(r.run_start - base).days + i for i in range(r.days)}
                assert span <= present and r.days == (r.run_end - r.run_start).days + 1
                covered |= span
        assert covered == present
        missing = {(g.d - base).days for g in gaps if g.k == k}
        assert missing == set(range(min(present), max(present) + 1)) - present


def _walk(pages, max_pages):
    """Sequential reading of the paging rules, page by page."""
    by_page = {p["page"]: p for p in pages}
    kept, k = [], 1
    while k <= max_pages:
        if k not in by_page:
            later = any(1 <= p <= max_pages and p > k for p in by_page)
            return kept, ("missing_page", k) if later else ("end_of_input", None)
        p = by_page[k]
        if p["status"] != 200:
            return kept, ("http_error", k)
        if p["kind"] != "object":
            return kept, ("bad_body", k)
        if not p["products"]:
            return kept, ("empty_page", k)
        kept.append(k)
        if p["total"] is not None and k >= p["total"]:
            return kept, ("total_pages", k)
        if k == max_pages:
            return kept, ("max_pages", None)
        k += 1
    return kept, ("end_of_input", None)


page_specs = st.fixed_dictionaries({
    "page": st.integers(0, 7),
    "status": st.sampled_from([200, 200, 200, 500]),
    "kind": st.sampled_from(["object", "object", "object", "truncated", "array"]),
    "products": st.integers(0, 2),
    "total": st.one_of(st.none(), st.integers(1, 7)),
})


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 9)), min_size=0, max_size=12),
       st.lists(st.tuples(keys, st.integers(0, 9), st.integers(0, 3)), min_size=0, max_size=12))
def test_upsert_replaces_each_updated_key_by_its_newest_update(spark, target_rows, update_rows):
    from retail_lake.operators.merge import upsert
    target = spark.createDataFrame([(k, v, 0) for k, v in target_rows], "k int, v int, ver int")
    updates = spark.createDataFrame(update_rows, "k int, v int, ver int")
    order = [desc("ver"), asc("v")]
    got = sorted(map(tuple, upsert(target, updates, ["k"], order).collect()), key=repr)
    newest = {}
    for k, v, ver in sorted(update_rows, key=lambda r: (-r[2], r[1])):
        newest.setdefault(k, (k, v, ver))
    want = [(k, v, 0) for k, v in target_rows if k not in newest] + list(newest.values())
    assert got == sorted(want, key=repr)
    again = sorted(map(tuple, upsert(spark.createDataFrame(got, "k int, v int, ver int"), updates, ["k"], order)
                       .collect()), key=repr)
    assert again == got


def test_results_do_not_depend_on_input_partitioning(spark, sf_small):
    from retail_lake.plans.catalog import catalog_latest_snapshot, curate_catalog, price_change_history
    from retail_lake.plans.kpis import gold_kpis
    from retail_lake.plans.sales import dedupe_transactions
    from retail_lake.plans.serving import merge_kpi_updates, serving_current_kpis
    from retail_lake.sources.tables import read_table

    def tables(parts):
        def load(name):
            df = read_table(spark, sf_small, name)
            return df.repartition(parts) if parts else df
        return {n: load(n) for n in ("store_transactions", "product_feed", "store_stock", "kpi_stage", "kpi_facts")}

    def results(t):
        curated = curate_catalog(t["product_feed"])
        return [
            gold_kpis(t["store_transactions"], curated, t["store_stock"]),
            catalog_latest_snapshot(curated),
            price_change_history(curated),
            dedupe_transactions(t["store_transactions"]),
            serving_current_kpis(t["kpi_facts"]),
            merge_kpi_updates(t["kpi_stage"], t["kpi_facts"]),
        ]

    def rows(df):
        # Sums of doubles may differ in the last bits with the summation
        # order, which partitioning changes; the rows chosen must not.
        def norm(v):
            if not isinstance(v, float):
                return v
            r = round(v, 6)
            return 0.0 if r == 0 else r
        return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())

    for a, b in zip(results(tables(None)), results(tables(13))):
        assert rows(a) == rows(b)
