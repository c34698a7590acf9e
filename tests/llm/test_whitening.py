"""Whitening against numpy over the whole table, and exact sums against Python's whole numbers."""

import math

import numpy as np
import pytest

from retail_lake.llm.whitening import exact_squares, whitened_components

NAN, INF = float("nan"), float("inf")


def test_squares_are_exact_at_every_size():
    for peak in (3, 1 << 40, (1 << 48) - 1, 1 << 55):
        values = np.array([[peak, -peak], [-peak + 1, 1], [7, 0]], np.int64)
        assert exact_squares(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


def test_components_match_numpy(spark):
    draws = np.random.default_rng(3).normal(size=(300, 5)) @ np.diag([3, 2, 1, 0.5, 0.2])
    rows = [(i, v.tolist(), "label") for i, v in enumerate(draws)]
    rows += [(900, draws[0].tolist(), "copy")] * 150 + [(901, None, ""), (902, [], ""), (903, [1.0, NAN, 0.0, 0.0, 0.0], ""),
                                                       (904, [1.0, None, 0.0, 0.0, 0.0], ""), (905, [INF] * 5, ""), (906, [1.0], "")]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, component string")
    found = whitened_components(vectors, n_components=3).collect()

    x = np.floor(draws * 256)
    n, centre = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == (300 + 150) * 3
    for r in found:
        own = x[0 if r.vec_id == 900 else r.vec_id]
        expected = (own - centre) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(own, x.sum(axis=0)))
        assert r.n == n and r.identity_error < 1e-9
    signs = {}
    for r in found:  # one sign per component
        own = x[0 if r.vec_id == 900 else r.vec_id]
        signs.setdefault(r.component, set()).add(np.sign(r.whitened * ((own - centre) @ axes[:, -r.component])))
    assert all(len(s) == 1 for s in signs.values())


def test_odd_tables(spark):
    def components(rows):
        vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>").coalesce(1)  # keeps their order
        return whitened_components(vectors).collect()

    assert components([]) == []
    assert components([(1, None)]) == []
    same = components([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [0.5, 1.0])])
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [
        (i, c, 1, 0, None, None) for i in (1, 2, None) for c in (1, 2)]
    line = components([(1, [0.0, 0.0]), (2, [1.0, 1.0])])
    assert [r.whitened is None for r in line] == [False, True] * 2
    assert abs(line[0].whitened) == pytest.approx(1.0)
