"""Remove long passages that occur more than once in a corpus, with a family of sparse suffix arrays.

A suffix is indexed only where the hash of its first bytes is the smallest in some stretch of text. Two
equal stretches pick the same suffix, so equal suffixes lead to every long match, while about one byte in
seventy has an entry. The entries are dealt out by suffix. In each task new batches are sorted, scanned
against the sorted levels that are there already, and merged with levels of their own size, which leaves
a logarithmic number of levels.

An entry stands for all windows of ``length`` bytes that picked it. Where their whole surroundings are
equal, all windows match; where only the suffix's beginning is, the windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.near_dedup import mixed
from retail_lake.llm.tables import stored

LENGTH = 200
PREFIX = 64
SLICE = 1 << 24
CHECKED_ROWS = 500_000
GROUP_ROWS = 10_000
ODD = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)


class Hashes:
    """Hashes of any stretches of a text's bytes."""

    def __init__(self, raw: np.ndarray):
        powers = np.multiply.accumulate(np.full(len(raw) + 1, ODD))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[raw] * powers[:-1], dtype=np.uint64)))
        self.back = np.multiply.accumulate(np.full(len(raw) + 1, np.uint64(pow(int(ODD), -1, 1 << 64))))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, values.dtype.type(-1 if values.dtype.kind == "i" else 2 ** 64 - 1))).reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1:width - 1 + n])


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def suffixes(raw: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Per indexed suffix: hash of its beginning, hash of the surroundings, first window, windows.

    A window of ``length`` bytes picks the suffix inside it whose first ``prefix`` bytes hash lowest.
    Long texts are taken in slices, each with all of its windows.
    """
    parts = []
    for low in range(0, max(len(raw) - length + 1, 0), SLICE):
        piece = raw[low:low + SLICE + length - 1]
        hashes = Hashes(piece)
        begins = hashes.of(slice(None, len(piece) - prefix + 1), slice(prefix, None))
        places = np.arange(len(begins), dtype=np.uint64)
        picked = sliding_minimum(begins & ~np.uint64((1 << 25) - 1) | places, length - prefix + 1) & np.uint64((1 << 25) - 1)
        first = np.concatenate(([0], np.flatnonzero(np.diff(picked)) + 1))
        count = np.diff(np.append(first, len(picked)))
        place = picked[first].astype(int)
        around = mixed(hashes.of(first, first + count - 1 + length) + (place - first).astype(np.uint64))
        parts.append((mixed(begins[place]), around, first + low, count))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, int, int))


def merged(levels: list[np.ndarray]) -> np.ndarray:
    """One sorted level: rows of suffix, surroundings, copies (up to 2) and the smallest text key."""
    rows = np.concatenate(levels)
    rows = rows[np.lexsort((rows["around"], rows["suffix"]))]
    starts = np.flatnonzero(np.append(True, (rows["suffix"][1:] != rows["suffix"][:-1]) | (rows["around"][1:] != rows["around"][:-1])))[:len(rows)]
    out = rows[starts]
    if len(rows):
        out["copies"] = np.minimum(np.add.reduceat(rows["copies"], starts), 2)
        out["text_key"] = np.minimum.reduceat(rows["text_key"], starts)
    return out


def scanned(new: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The suffixes that two sorted levels share."""
    at = np.minimum(np.searchsorted(level["suffix"], new["suffix"]), max(len(level) - 1, 0))
    return new["suffix"][level["suffix"][at] == new["suffix"]] if len(level) else new["suffix"][:0]


ENTRY = np.dtype([("suffix", np.int64), ("around", np.int64), ("copies", np.int64), ("text_key", np.int64)])


def matching_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one task's suffixes batch by batch; return the entries of those that occur more than once."""
    levels: list[np.ndarray] = []
    matches = [np.zeros(0, np.int64)]
    for batch in batches:
        new = np.empty(batch.num_rows, ENTRY)
        for name in ENTRY.names:
            new[name] = batch.column(name).to_numpy()
        new = merged([new])
        matches += [new["suffix"][new["copies"] > 1], new["suffix"][1:][new["suffix"][1:] == new["suffix"][:-1]]]
        matches += [scanned(new, level) for level in levels]
        while levels and len(levels[-1]) <= 2 * len(new):
            new = merged([new, levels.pop()])
        levels.append(new)
        matches = [np.unique(np.concatenate(matches))]
    if levels:
        whole = merged(levels)
        for rows in np.array_split(whole[np.isin(whole["suffix"], matches[0])], len(whole) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[n])) for n in ENTRY.names], names=list(ENTRY.names))


SURROUNDINGS = pa.schema([("text_key", pa.int64()), ("suffix", pa.int64()), ("first", pa.int64()), ("windows", pa.int64()),
                          ("whole", pa.bool_()), ("bytes", pa.binary())])


def matching_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur in two entries; the input is sorted by suffix."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        first, count = rows["first"].to_numpy(), rows["windows"].to_numpy()
        starts = np.concatenate(([0], np.cumsum(count - 1 + length)))[:-1]
        entry = np.repeat(np.arange(len(first)), count)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
        at = starts[entry] + step
        _, same = np.unique(Hashes(np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)).of(at, at + length), return_inverse=True)
        whole = rows["whole"].to_numpy()[entry]
        hit = (np.bincount(same, np.where(whole, 2, 1))[same] > 1) & ~whole
        begins = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (step > 0)))
        ends = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.append(step[1:], 0) > 0)))
        return pa.RecordBatch.from_arrays([pa.array(rows["text_key"].to_numpy()[entry[begins]]), pa.array(first[entry[begins]] + step[begins]),
                                           pa.array(ends - begins + 1)], names=["text_key", "first", "windows"])

    waiting = SURROUNDINGS.empty_table()
    for batch in batches:
        waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch]).select(SURROUNDINGS.names).cast(SURROUNDINGS)])
        suffix = waiting["suffix"].to_numpy()
        complete = int(np.searchsorted(suffix, suffix[-1])) if len(suffix) else 0
        for low, high in stretches(suffix[:complete]):
            yield compared(waiting.slice(low, high - low))
        waiting = waiting.slice(complete)
    if waiting.num_rows:
        yield compared(waiting)


def stretches(suffix: np.ndarray, rows: int = 5_000) -> Iterator[tuple[int, int]]:
    """Ranges of about ``rows`` sorted entries that do not part equal suffixes."""
    low = 0
    while low < len(suffix):
        high = int(np.searchsorted(suffix, suffix[min(low + rows, len(suffix)) - 1], side="right"))
        yield low, high
        low = high


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                      prefix: int = PREFIX) -> DataFrame:
    """``row`` (all columns as a struct), ``n_bytes, n_removed, n_spans, kept_sha256, spans, kept`` per row.

    A byte is removed when a ``length``-byte string that covers it starts anywhere else in the corpus,
    the same text included; matches stay within texts and are judged on the input. ``spans`` are the
    maximal removed stretches ``(start, end)`` in bytes, ``kept`` is the rest as binary. NULL texts are
    empty. Every row counts as a text of its own, so rows repeated in full are removed in all places.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("text_key"), F.col(text).alias("text"))
    texts = rows.select("text_key", "text")
    names = ("text_key", "suffix", "around", "first", "windows")

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                some = batch.slice(i, 200)
                found = [suffixes(as_bytes(t.as_py()), length, prefix) for t in some.column(1)]
                keys = np.repeat(some.column(0).to_numpy(), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(c.view(np.int64)) for c in columns)], names=list(names))

    entries = texts.mapInArrow(index_rows, ", ".join(f"{n} long" for n in names))
    combined = entries.groupBy("suffix", "around").agg(F.least(F.count("*"), F.lit(2)).alias("copies"), F.min("text_key").alias("text_key"))
    matches = stored(combined.repartition("suffix").mapInArrow(matching_suffixes, ", ".join(f"{n} long" for n in ENTRY.names)),
                     "matching-suffixes")
    matches = matches.withColumnRenamed("text_key", "first_key")
    placed = stored(entries.join(matches, ["suffix", "around"]).select(
        "text_key", "suffix", "first", "windows", (F.col("copies") > 1).alias("whole"), (F.col("text_key") == F.col("first_key")).alias("leads")),
        "matching-entries")

    # Entries whose surroundings are unique may still match in part: compare their windows with those
    # of all entries under the same suffix, each distinct surroundings once.
    open_suffixes = placed.filter("NOT whole").select("suffix").distinct()
    unsure = (placed.filter("leads OR NOT whole").join(open_suffixes, "suffix", "left_semi").groupBy("text_key")
              .agg(F.collect_list(F.struct("suffix", "first", "windows", "whole")).alias("entries")))
    unsure = stored(unsure, "partial-entries")
    few = unsure.count() <= CHECKED_ROWS  # then the texts stay where they are; else both sides are shuffled

    def with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, content, found in zip(*(batch.column(i) for i in range(3))):
                raw, found = as_bytes(content.as_py()), found.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"text_key": text_key.as_py(), **e, "bytes": raw[e["first"]:e["first"] + e["windows"] - 1 + length].tobytes()}
                     for e in found], schema=SURROUNDINGS)

    open_texts = texts.join(F.broadcast(unsure.select("text_key")) if few else unsure.select("text_key"), "text_key", "left_semi")
    around = stored(open_texts.dropDuplicates(["text_key"]).join(unsure, "text_key").mapInArrow(
        with_bytes, "text_key long, suffix long, first long, windows long, whole boolean, bytes binary"), "surroundings")
    large = around.groupBy("suffix").count().filter(F.col("count") > GROUP_ROWS).select("suffix")
    partial = (around.join(large, "suffix", "left_anti").repartition("suffix").sortWithinPartitions("suffix")
               .mapInArrow(lambda b: matching_windows(b, length), "text_key long, first long, windows long"))
    # A suffix with very many surroundings is spread over the cluster by the windows themselves.
    windows = around.join(large, "suffix", "left_semi").select("text_key", "first", "whole", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("i"))
    windows = windows.select("text_key", (F.col("first") + F.col("i")).alias("first"), "whole",
                             F.xxhash64(F.substring("bytes", (F.col("i") + 1).cast("int"), F.lit(length))).alias("window"))
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("whole").alias("elsewhere")).filter("n > 1 OR elsewhere")
    partial = partial.union(windows.filter("NOT whole").join(repeated.select("window"), "window", "left_semi")
                            .select("text_key", "first", F.lit(1).cast("long")))
    found = (placed.filter("whole").select("text_key", "first", "windows").union(partial).distinct()
             .groupBy("text_key").agg(F.collect_list(F.col("first") * 256 + F.col("windows")).alias("found")))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for contents, found in batches:
            yield pd.DataFrame([removed(as_bytes(t), f, length) for t, f in zip(contents, found)],
                               columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])

    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>, kept binary")
    return (rows.join(found, "text_key", "left").select("row", result("text", "found").alias("result"))
            .select("row", "result.*"))


def removed(raw: np.ndarray, found: np.ndarray | None, length: int) -> tuple:
    """Cut the windows in ``found`` (first * 256 + number of windows) out of a text."""
    edges = np.zeros(len(raw) + 1, np.int64)
    if found is not None:
        first, windows = np.divmod(np.asarray(found, np.int64), 256)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + windows - 1 + length, -1)
    inside = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    kept = raw[~inside[:-1]].tobytes()
    spans = turns.reshape(-1, 2)
    return len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), spans.tolist(), kept
