"""Approximate nearest neighbours by inner product, with learned partitions.

On a bounded sample of vectors the neighbour graph is cut into partitions of equal size, so that few
neighbours are separated. A softmax classifier then learns to tell a vector's partition. It places
every row in one partition and sends each query to the several most probable ones, as many as the
sample needs for the wanted recall; there the exact inner products decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

SAMPLE_ROWS = 8192
PARTITIONS = 16
WANTED_RECALL = 0.97
CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 5_000


class Router(NamedTuple):
    weights: np.ndarray
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions by falling probability, per row."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Per row the ``k`` other rows with the largest inner product."""
    found = []
    for i in range(0, len(x), 512):
        scores = x[i:i + 512] @ x.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())  # a view would keep all columns
    return np.concatenate(found)


def balanced_partitions(x: np.ndarray, graph: np.ndarray, n_parts: int, sweeps: int = 12) -> np.ndarray:
    """Label the graph's nodes with parts of equal size (within 5%), keeping neighbours together.

    Halving along the main direction of each part gives a start; then nodes move to the part that
    holds most of their neighbours, those that gain most first, while that part has room.
    """
    parts = [np.arange(len(x))]
    while len(parts) < n_parts:
        rows = parts.pop(0)
        spread = x[rows] - x[rows].mean(axis=0)
        direction = np.linalg.eigh(spread.T @ spread)[1][:, -1]
        order = rows[np.argsort(spread @ direction, kind="stable")]
        parts += [order[:len(order) // 2], order[len(order) // 2:]]
    label = np.empty(len(x), int)
    for i, rows in enumerate(parts):
        label[rows] = i
    room = int(np.ceil(1.05 * len(x) / n_parts))
    heads, tails = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    for _ in range(sweeps):
        near = np.zeros((len(x), n_parts))
        np.add.at(near, (heads, label[tails]), 1)
        np.add.at(near, (tails, label[heads]), 1)
        best = near.argmax(axis=1)
        gain = near[np.arange(len(x)), best] - near[np.arange(len(x)), label]
        size = np.bincount(label, minlength=n_parts)
        for node in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if size[best[node]] < room:
                size[label[node]] -= 1
                size[best[node]] += 1
                label[node] = best[node]
    return label


def fit_softmax(x: np.ndarray, label: np.ndarray, n_parts: int, steps: int = 400) -> np.ndarray:
    truth = np.eye(n_parts)[label]
    w = ahead = np.zeros((x.shape[1] + 1, n_parts))
    rate = 2 / (float((x ** 2).sum(axis=1).mean()) * 2 + 1)
    for step in range(1, steps + 1):
        margins = x @ ahead[:-1] + ahead[-1]
        chance = np.exp(margins - margins.max(axis=1, keepdims=True))
        slope = (chance / chance.sum(axis=1, keepdims=True) - truth) / len(x)
        new = ahead - rate * np.vstack([x.T @ slope, slope.sum(axis=0)])
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


def fit_router(x: np.ndarray, k: int, n_parts: int = PARTITIONS, recall: float = WANTED_RECALL) -> Router:
    """Learn partitions from sample vectors; the number of probes is set by the recall on the sample."""
    n_parts = max(1, min(n_parts, len(x) // (4 * k)))
    if n_parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(x, k)
    weights = fit_softmax(x, balanced_partitions(x, graph, n_parts), n_parts)
    ranked = Router(weights, 0).ranked(x)
    place = np.argsort(ranked, axis=1)
    needed = place[np.arange(len(x))[:, None], ranked[:, 0][graph]] + 1
    return Router(weights, int(np.searchsorted(np.cumsum(np.bincount(needed.ravel())) / needed.size, recall)))


def usable(vector: str) -> Column:
    """Whether a vector is present, finite throughout and not zero."""
    inside = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(inside & F.exists(vector, lambda v: v != 0), F.lit(False))


def best_of(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties going to the smaller id."""
    q, c = (np.array(f.vector.tolist(), float).reshape(len(f), -1) for f in (queries, candidates))
    ids, parts = candidates.id.to_numpy(), []
    for i in range(0, len(q) if len(c) else 0, 256):
        scores = q[i:i + 256] @ c.T
        scores[queries.id.to_numpy()[i:i + 256, None] == ids] = -np.inf
        limits = np.partition(scores, -k, axis=1)[:, -k] if k < len(c) else np.full(len(scores), -np.inf)
        for row, limit in enumerate(limits):
            near = np.flatnonzero((scores[row] >= limit - 1e-9 * (1 + abs(limit))) & (scores[row] > -np.inf)
                                  if limit > -np.inf else scores[row] > -np.inf)
            exact = (c[near] * q[i + row]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            parts.append(pd.DataFrame({"query_id": queries.id.iloc[i + row], "vec_id": ids[near[order]], "score": exact[order]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                       sample_rows: int = SAMPLE_ROWS, n_parts: int = PARTITIONS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each query row.

    NULL, zero and non-finite vectors, those with NULL components, a NULL key or another length than
    most take no part. Fewer candidates than ``k`` are all returned. Repeated rows count once. The
    router is fitted on ``sample_rows`` rows picked by hash; every row is indexed.
    """
    spark = rows.sparkSession
    valid = rows.filter(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    # Copies of a row would take the places of other neighbours among a block's best.
    valid = stored(valid.groupBy("id", "vector").agg(F.max("is_query").alias("is_query")), "distinct-vectors")
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.filter(F.size("vector") == length.n)
    sample = valid.select("vector", F.xxhash64("id").alias("place")).orderBy("place").limit(sample_rows).toPandas()
    router = fit_router(np.array(sample.vector.tolist(), float), k, n_parts)

    @F.pandas_udf("array<int>")
    def ranked_parts(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.array(vectors.tolist(), float))[:, :router.probes].astype(np.int32)))

    placed = stored(valid.withColumn("parts", ranked_parts("vector")), "placed-vectors")
    # Partitions are dealt out in blocks of bounded size, and every block of a partition's queries
    # meets every block of its rows; a vector that a third of the rows share fills many blocks.
    sizes = placed.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(
        F.ceil(F.count("*") / CANDIDATES_PER_BLOCK).cast("int").alias("row_blocks"))
    asked = placed.filter("is_query").select(F.explode("parts").alias("part")).groupBy("part").agg(
        F.ceil(F.count("*") / QUERIES_PER_BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(sizes.join(asked, "part"))  # one row per partition
    block_of = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = (placed.select("id", "vector", F.get("parts", F.lit(0)).alias("part")).join(blocks, "part")
                  .select("id", "vector", "part", block_of("row_blocks").alias("row_block"), every("query_blocks").alias("query_block")))
    queries = (placed.filter("is_query").select("id", "vector", F.explode("parts").alias("part")).join(blocks, "part")
               .select("id", "vector", "part", block_of("query_blocks").alias("query_block"), every("row_blocks").alias("row_block")))
    by = ("part", "row_block", "query_block")
    queries = queries.select(*(F.col(c).alias(c) for c in ("id", "vector", *by)))  # columns apart from the candidates'
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInPandas(
        lambda q, c: best_of(q, c, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
