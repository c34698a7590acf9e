"""Whiten embeddings: rotate them onto the main axes of their covariance and scale each axis to variance 1.

Covariances come from variances alone, by polarisation: for centred values a and b,
``(a + b)**2 - a**2 - b**2 = 2 * a * b``. So the squares of every dimension and of the sum of every pair of
dimensions are added up, and differences of those sums give the whole covariance matrix. Vectors are put
on a grid of whole numbers first and multiplied by their count before centring, which keeps all sums
exact whatever the order of the rows. A matrix with a row per dimension is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

GRID = 256
BLOCK_ROWS = 4096
LIMB = 24
SUMS = "i int, j int, total decimal(38,0)"


class Whitening(NamedTuple):
    """What maps a grid vector to its components: the fit list's size and sums, eigenvectors and eigenvalues."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(vectors: DataFrame, key: str, vector: str, grid: int = GRID) -> DataFrame:
    """``key, x``: vectors as whole numbers of 1/``grid``, rounded down.

    Vectors that are NULL or empty, or hold a NULL or non-finite entry, are left out. So are those
    whose length is not the most frequent one (of equally frequent ones, the greatest).
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))
    rows = vectors.filter(usable).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * grid).cast("bigint")).alias("x"))
    rows = stored(rows, "grid-vectors")
    width = rows.groupBy(F.size("x").alias("width")).count().agg(F.max_by("width", F.struct("count", "width"))).first()[0]
    return rows.filter(F.size("x") == (width or 0))


def exact_squares(values: np.ndarray) -> list[int]:
    """The sum of squares of each column, exact for numbers below 2**48 and, more slowly, beyond."""
    if len(values) and np.abs(values).max() >= 1 << 2 * LIMB:
        return (values.astype(object) ** 2).sum(axis=0).tolist()
    high, low = values >> LIMB, values & ((1 << LIMB) - 1)
    parts = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(hh << 2 * LIMB) + (hl << LIMB + 1) + ll for hh, hl, ll in zip(*parts)]


def centred(batch: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """A row per vector: its entries times ``n``, minus the sums over the fit list."""
    return batch.flatten().to_numpy().reshape(len(batch), -1) * n - sums


def covariance(fit: DataFrame, n: int, sums: list[int]) -> list[list[int]]:
    """``n**3`` times the covariance of the vectors in column ``x``, exact."""
    width, means = len(sums), np.array(sums, np.int64)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0] * (width - i) for i in range(width)]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = centred(batch.column(0)[start:start + BLOCK_ROWS], n, means)
                for i in range(width):
                    # First the dimension itself, then its sum with each later one.
                    block = np.concatenate((rows[:, i:i + 1], rows[:, i:i + 1] + rows[:, i + 1:]), axis=1)
                    totals[i] = [a + b for a, b in zip(totals[i], exact_squares(block))]
        pairs = [(i, i + k, Decimal(t)) for i, row in enumerate(totals) for k, t in enumerate(row)]
        i, j, total = zip(*pairs)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38, 0))],
                                         names=["i", "j", "total"])

    found = fit.select("x").mapInArrow(squares, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    total = {(r.i, r.j): int(r.total) for r in found}
    return [[total[i, i] if i == j else (total[min(i, j), max(i, j)] - total[i, i] - total[j, j]) // 2
             for j in range(width)] for i in range(width)]


def fit_whitening(fit: DataFrame, n_components: int) -> Whitening | None:
    """The whitening of the distinct vectors in column ``x``; None without any vector."""
    n = fit.count()
    if n == 0:
        return None
    per_dimension = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    sums = [int(r.s) for r in sorted(per_dimension.collect())]
    products = covariance(fit, n, sums)
    matrix = np.array([[p / n ** 3 for p in row] for row in products])
    variances, axes = np.linalg.eigh(matrix)
    first = np.argsort(-variances)[:n_components]
    return Whitening(n, sums, axes[:, first], variances[first], float(np.trace(matrix)))


def with_components(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``deviation``, the exact squared distance from the mean times ``n**2``, and
    ``components``, the whitened vector. An axis along which nothing varies gives NULL."""
    means = np.array(model.sums, np.int64)
    varied = model.variances > 1e-12 * max(model.total_variance, 1e-300)
    scale = model.axes / np.sqrt(np.where(varied, model.variances, 1.0)) / model.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = centred(part.column(1), model.n, means)
                fits = np.einsum("ij,ij->i", x.astype(float), x.astype(float)) < 2.0 ** 62
                out = x.astype(float) @ scale
                cells = pa.array(out.ravel(), mask=np.tile(~varied, len(out)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.einsum("ij,ij->i", x, x), mask=~fits),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), cells)],
                    names=["key", "deviation", "components"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "x").mapInArrow(project, f"key {kind}, deviation bigint, components array<double>")


def whitened_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                        n_components: int = 4, grid: int = GRID) -> DataFrame:
    """A row per usable vector and component: ``key, component, n, deviation, whitened, explained, identity_error``.

    The covariance is that of the ``n`` different grid vectors, so copies don't count. ``explained`` is
    the component's share of all variance. ``identity_error`` tells how far the covariance of the
    whitened fit list is from the identity. Components along which nothing varies have NULL in
    ``whitened``; a ``deviation`` beyond 2**62 is NULL. Rows repeated in the input are repeated in the
    result; an empty table gives an empty result. ``on_grid`` tells which vectors are usable.
    """
    rows = on_grid(vectors, key, vector, grid)
    fit = stored(rows.select("x").distinct(), "fit-vectors")
    model = fit_whitening(fit, n_components)
    if model is None:
        model = Whitening(1, [0], np.ones((1, 1)), np.zeros(1), 0.0)  # there are no rows to apply it to
    check = with_components(fit.select(F.lit(0).alias("key"), "x"), model)
    k = len(model.variances)
    errors = check.agg(*(F.abs(F.covar_pop(F.get("components", F.lit(i)), F.get("components", F.lit(j))) - float(i == j))
                         for i in range(k) for j in range(i, k))).first()
    error = max((e for e in errors if e is not None), default=None)
    explained = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    shares = F.array(*(F.lit(e).cast("double") for e in explained))
    return (with_components(rows, model)
            .select("key", "deviation", F.posexplode("components").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
