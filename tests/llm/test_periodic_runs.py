"""Periodic runs against a search that tries every period at every place."""

from hypothesis import given, settings
from hypothesis import strategies as st

from retail_lake.llm.periodic_runs import collapsed_runs, find_runs

WORDS = st.lists(st.sampled_from("ab"), max_size=12)


def runs_by_trial(words, repeats=4, min_words=6):
    """Per period, the longest stretches of equal words that far apart."""
    best = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, repeats * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS.filter(bool), st.integers(1, 9), WORDS), max_size=4))
def test_all_runs_are_found_and_nothing_else(parts):
    texts = [before + repeated * times + after for before, repeated, times, after in parts]
    assert find_runs(texts) == [runs_by_trial(words) for words in texts]


def test_other_limits():
    words = list("xabababaybbbz")
    assert find_runs([words], repeats=3, min_words=3) == [runs_by_trial(words, 3, 3)]
    assert runs_by_trial(words, 3, 3) == [(1, 7, 2), (9, 3, 1)]


def test_many_repeats_take_few_steps():
    assert find_runs([["a"] * 100_000]) == [[(0, 100_000, 1)]]
    assert len(find_runs([["x", *"aaaaaa"] * 10_000])[0]) == 10_001


def test_collapse_keeps_the_first_period(spark):
    rows = [(1, "so it goes\ton  and on and on and on and on.", "kept"), (2, None, None), (3, "", "x"), (None, "ha " * 7, "y"),
            (None, "ha " * 7, "y"), (4, " \n ", "z"), (5, "é é " * 6, "no-break spaces join words")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, collapsed string")
    found = [(r.row.doc_id, r.row.collapsed, [tuple(x) for x in r.runs], r.collapsed) for r in collapsed_runs(docs).collect()]
    assert found == [
        (1, "kept", [(3, 8, 2)], "so it goes on and on."), (2, None, [], ""), (3, "x", [], ""), (None, "y", [(0, 7, 1)], "ha"),
        (None, "y", [(0, 7, 1)], "ha"), (4, "z", [], ""), (5, "no-break spaces join words", [(0, 6, 1)], "é é")]
    assert collapsed_runs(docs.limit(0)).collect() == []
