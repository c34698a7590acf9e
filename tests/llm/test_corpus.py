"""The training-data operators against brute force, round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from retail_lake.llm import repeated_text
from retail_lake.llm.exact_dedup import drop_exact_copies, with_duplicate_groups
from retail_lake.llm.html_blocks import leaf_blocks
from retail_lake.llm.language import fit_language_model, identify
from retail_lake.llm.main_text import fit_main_text_model, labelled_pages, main_text
from retail_lake.llm.mixing import mix, mixed_documents
from retail_lake.llm.neighbours import nearest_neighbours
from retail_lake.llm.queries import segmentation_query, url_filter_query
from retail_lake.llm.repeated_text import repeated_passages
from retail_lake.llm.segmentation import decoded, model_bytes, sampled_segmentations
from retail_lake.llm.url_filter import fit_url_model, judge_urls
from retail_lake.llm.url_labels import labelled_urls
from retail_lake.llm.warc import assemble_captures, read_warc, write_warc

COLUMNS = "doc_id long, text string, lang string, source string, id string"


def sentences(rng, n, letters="aeioulnrst"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [sentences(rng, rng.choice((1, 2, 5, 60, 120))) for _ in range(60)]
    for i in range(25):  # near copies, exact copies and shared passages
        words = texts[i % 5 + 3].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i], texts[i][:300] + sentences(rng, 40)]
    texts += [None, None, "", "   ", "12 34", "é" * 250, "é" * 250 + "x", "The End", "the end"]
    rows = [(i, t, "en", ("b", "a", None)[i % 3], "other") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    for r in with_duplicate_groups(docs).collect():
        ids = groups[r.row.text or ""]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.kept == (r.id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert with_duplicate_groups(nothing).count() == drop_exact_copies(nothing).count() == 0


def test_mix_meets_capped_targets(spark, docs, nothing):
    # Weights 5, 2, 1: the small first source stops at three times its size.
    rows = [(i, "w " * 10, None, "a" if i < 10 else "b" if i < 200 else "c", None) for i in range(400)]
    parts = mix(spark.createDataFrame(rows, COLUMNS), rows_per_slice=20).toPandas()
    totals = parts.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert totals.target.round(3).tolist() == [300.0, 2466.667, 1233.333]
    assert (totals.taken - totals.target).abs().max() <= 1
    assert (parts.taken <= 3 * parts["size"]).all()
    places = [p[0] for p in parts.positions if len(p)]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert mix(docs).count() == docs.count()
    assert mixed_documents(docs).columns == docs.columns
    assert mix(nothing).count() == 0


def brute_components(rows, n_words, per_mille):
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(n_words, len(words))
        sets[key] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    label = {k: k for k in sets if k is not None}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                both = len(sets[a] & sets[b])
                if label[a] > label[b] and both and 1000 * both >= per_mille * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {k: (len(sets[k]), label[k]) for k in label}


@pytest.mark.parametrize("group_rows", [10_000, 1])
def test_repeated_passages_equal_brute_force(docs, rows, nothing, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group_rows)
    texts = [(r[1] or "").encode() for r in rows]
    counts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = {}
    for text in texts:
        gone = set()
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[text] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), kept)
    for r in repeated_passages(docs).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[(r.row.text or "").encode()]
        assert r.kept_sha256 == hashlib.sha256(r.kept).hexdigest()
    assert repeated_passages(nothing).count() == 0


def test_segmentations_decode_to_the_text(docs, nothing):
    model = model_bytes()
    found = sampled_segmentations(docs, model, k=3)
    rows = found.select("row.text", F.explode("samples").alias("s")).select(
        "text", "s.*", decoded(F.col("s.pieces"), model).alias("back")).collect()
    assert all((r.text or "") == r.back and 0 <= r.inclusion <= 1 for r in rows)
    assert all(len({tuple(s.pieces) for s in r.samples}) == len(r.samples) for r in found.select("samples").collect())
    again = sampled_segmentations(docs.repartition(5), model, k=3)
    pieces = lambda df: sorted(map(str, df.select("row.doc_id", "samples.pieces").collect()))
    assert pieces(again) == pieces(found)
    assert sampled_segmentations(nothing, model).count() == 0


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(1)
    letters = {"en": "thewandiso", "de": "eichnsubrk", "fr": "eauxloiqsp", "es": "oasdelrqun"}
    made = [(i, sentences(rng, 30, letters[lang]), lang, None, None) for i, lang in enumerate(list(letters) * 40)]
    frame = spark.createDataFrame(made, COLUMNS)
    model = fit_language_model(frame.filter("doc_id < 100"))
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    found = frame.filter("doc_id >= 100").select("lang", identify(model).alias("f")).collect()
    assert sum(r.lang == r.f.language for r in found) >= 0.95 * len(found)
    assert {r.f.language for r in odd.select(identify(model).alias("f")).collect()} == {"und"}
    assert fit_language_model(nothing) is None


def test_url_rules_come_before_the_model(spark):
    urls = ["http://A.example.NET/en/x?q", "http://a.net/x", "https://b.example.com/de/", "http://x.org/fr/1#t", "http://notnet/x", None, "no url", "http://a.net"]
    labelled = spark.createDataFrame([(f"http://good{i}.org/news/{i}", "allow") for i in range(40)]
                                     + [(f"http://bad{i}.org/casino/{i}", "block") for i in range(40)], "url string, verdict string")
    weights = fit_url_model(labelled)
    frame = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    found = {r.row.url: r for r in judge_urls(frame, weights).collect()}
    assert [found[u].rule for u in urls] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [found[u].verdict for u in urls[:4]] == ["allow", "block", "block", "allow"]
    assert (found[None].host, found[None].path) == ("", "") and found[urls[0]].host == "a.example.net"
    held_out = spark.createDataFrame([("http://good99.org/news/99",), ("http://bad77.org/casino/77",)], "url string")
    assert {r.row.url[7]: r.verdict for r in judge_urls(held_out, weights).collect()} == {"g": "allow", "b": "block"}


def test_url_model_judges_held_out_labels(spark):
    held_out = lambda row: zlib.crc32(row[0].split("/")[2].encode()) % 5 == 0
    labelled, kind = labelled_urls(), "url string, verdict string"
    weights = fit_url_model(spark.createDataFrame([r for r in labelled if not held_out(r)], kind))
    judged = judge_urls(spark.createDataFrame([r for r in labelled if held_out(r)], kind), weights, rules=()).collect()
    for verdict in ("allow", "block"):
        right = [r.verdict == verdict for r in judged if r.row.verdict == verdict]
        assert len(right) > 200 and sum(right) > 0.9 * len(right)


def test_url_query_blocks_unwanted_sites_in_any_language(spark, tmp_path):
    wanted = [f"http://{h}.example.com/{d}/{i}" for i, h in enumerate(("village-museum", "www.riverschool", "garden-weekly")) for d in ("en", "fr", "es")]
    unwanted = [f"http://{h}.example.com/{d}/{i}" for i, h in enumerate(("poker-palace", "www.viagra-store", "casino-nights")) for d in ("en", "fr", "es")]
    by_rule = [f"http://{h}{i}.example.{e}" for i in range(30) for h, e in (("a", "net/en/1"), ("b", "com/de/2"), ("c", "org/fr/3"), ("d", "net/es/4"))]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(wanted + unwanted + by_rule)], "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = {r.page_id: r.verdict for r in url_filter_query(spark, str(tmp_path)).collect()}
    assert [verdicts[i] for i in range(18)] == ["allow"] * 9 + ["block"] * 9


def test_main_text(spark):
    model = fit_main_text_model(labelled_pages(200))
    wrong = total = 0
    for page, keep in labelled_pages(100, seed=8):
        blocks = leaf_blocks(page)
        total += len(blocks)
        wrong += sum((b.text in keep) != bool(y) for b, y in zip(blocks, model.label(blocks)))
    assert wrong < 0.03 * total
    page = ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One &amp;\n two <b>bo</b>ld words.<script>if (a<b) x</script>"
            "<p>Next one.</article><footer>© us</footer>")
    frame = spark.createDataFrame([(page,), (None,), ("",), ("<",)], "html string")
    assert [r[0] for r in frame.select(main_text("html", model)).collect()][:3] == ["Title\nOne & two bold words.\nNext one.", "", ""]


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/x", "<p>WARC/1.1\r\n\r\nWARC-Type: response</p>"), (2, "http://b.org", "same é"), (3, None, "same é"),
             (4, "http://c.org/\r\nx", None), (5, "http://d.org", ""), (5, "http://d.org", "")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {int(r.metadata[0]["page"]): r for r in assemble_captures(read_warc(spark, str(tmp_path / "w"))).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert bytes(found[1].capture.payload).decode() == pages[0][2]
    assert [found[i].capture.record_type for i in range(1, 6)] == ["response", "response", "revisit", "response", "revisit"]
    assert found[3].capture.refers_to == found[2].capture_id and found[3].capture.payload_bytes == 7
    assert all(r.request.record_type == "request" for r in found.values())


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[100:400] = vectors[100]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for i in range(0, 1500, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10]) & set(found[found.query_id == i].vec_id))
    assert hits >= 0.9 * 750 and found.groupby("query_id").size().eq(10).all() and found.query_id.nunique() == 75
    assert nearest_neighbours(frame.filter("vec_id >= 2000"), F.lit(True)).count() == 0


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 8)).round(3)
    near = int(np.argsort(-(vectors @ vectors[0]))[0]) or int(np.argsort(-(vectors @ vectors[0]))[1])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors) for _ in range(20 if i == near else 2)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=10)
    scores = vectors @ vectors[0]
    scores[0] = -np.inf
    assert [r.vec_id for r in found.orderBy("rank").collect()] == np.argsort(-scores)[:10].tolist()
