"""Sampled segmentations against exact probabilities, on a vocabulary made up for the test."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from retail_lake.llm import segmentation
from retail_lake.llm.segmentation import (
    UNITS, Lattice, Vocabulary, model_bytes, piece_ids, piece_tables, sample_texts, sampled_segmentations, units,
)

WEIGHTS = {"a": 5, "b": 4, "c": 1, "ab": 6, "bc": 3, "abc": 2, "ca": 2, " ": 1}
PIECES = list(WEIGHTS)
N = 40_000


def all_segmentations(text):
    if not text:
        return {(): 1.0}
    return {(piece, *rest): WEIGHTS[piece] * weight for piece in PIECES if text.startswith(piece)
            for rest, weight in all_segmentations(text[len(piece):]).items()}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(piece_tables({p: (i, float(np.log(w))) for i, (p, w) in enumerate(WEIGHTS.items())}), [], 100, -30.0)


def test_draws_and_inclusion_scores_match_exact_probabilities(vocabulary):
    weights = all_segmentations("abcab")
    exact = {s: w / sum(weights.values()) for s, w in weights.items()}
    lattice = Lattice(["ab", "cab", "abcab"], vocabulary)
    seeds = np.random.default_rng(1).integers(0, 1 << 63, N).astype(np.uint64)
    firsts, seconds, estimates = Counter(), Counter(), defaultdict(float)
    for samples in sample_texts(lattice, [np.array([2])] * N, seeds, 2):
        found = [tuple(PIECES[i] for i in piece_ids(lattice, edges, 100)) for edges, _, _ in samples]
        assert len(set(found)) == 2
        firsts[found[0]] += 1
        seconds[found[1]] += 1
        for segmentation, (_, log_prob, inclusion) in zip(found, samples):
            assert np.exp(log_prob) == pytest.approx(exact[segmentation])
            estimates[segmentation] += 1 / inclusion
    for s, p in exact.items():
        second = sum(q * p / (1 - q) for other, q in exact.items() if other != s)
        assert firsts[s] / N == pytest.approx(p, abs=0.012)
        assert seconds[s] / N == pytest.approx(second, abs=0.012)
        assert estimates[s] / N == pytest.approx(1, abs=0.1)


def test_few_segmentations_are_all_given(vocabulary):
    lattice = Lattice(["abc", "x"], vocabulary)
    samples = sample_texts(lattice, [np.array([0]), np.array([1]), np.array([0, 1])], np.array([1, 2, 3], np.uint64), 9)
    assert [len(s) for s in samples] == [4, 1, 4]
    assert [piece_ids(lattice, edges, 100).tolist() for edges, _, _ in samples[1]] == [[100 + ord("x")]]
    assert all(inclusion == 1 for s in samples for *_, inclusion in s)
    assert sum(np.exp(log_prob) for _, log_prob, _ in samples[0]) == pytest.approx(1)


def test_units_are_words_with_their_spaces():
    # White space made up for the test.
    for text in ("", " a", " a b\nc", " a\n\nb \n", "  a", " a  b", " a\n b", "\n", " \n a", " a\0b c", " a\tb\r\n c ", " é 日本\u3000語"):
        assert units(text) == UNITS.findall(text)
        assert "".join(units(text)) == text


def test_kept_words_have_the_lattices_that_they_had(vocabulary):
    words = ["ab", "x", "cab", "abcab", "b"]
    some = np.array([0, 2, 3])
    whole, part = Lattice(words, vocabulary), Lattice([words[i] for i in some], vocabulary)
    whole.keep(some)
    for name in ("start", "text", "left", "first", "next", "ids", "share", "others"):
        assert getattr(whole, name).tolist() == getattr(part, name).tolist()
    assert whole.upto == pytest.approx(part.upto)


def test_frequent_words_are_not_built_again(spark, monkeypatch):
    built = spark.sparkContext.accumulator(0)
    of_many = Lattice.of_many.__func__

    def counted(cls, words, *rest):
        built.add(len(words))
        return of_many(cls, words, *rest)

    # Made-up texts: six words that all share, and five of each text's own.
    docs = spark.createDataFrame([(i, "the cat and the dog ran off " + " ".join(f"w{i}x{j}" for j in range(5))) for i in range(40)],
                                 "doc_id int, text string").coalesce(1)
    expected = {r.row.doc_id: r.samples for r in sampled_segmentations(docs, model_bytes()).collect()}
    monkeypatch.setattr(segmentation, "BATCH_CHARS", 1)
    monkeypatch.setattr(segmentation, "KNOWN_WORDS", 20)
    monkeypatch.setattr(Lattice, "of_many", classmethod(counted))
    assert {r.row.doc_id: r.samples for r in sampled_segmentations(docs, model_bytes()).collect()} == expected
    assert built.value == 6 + 40 * 5
