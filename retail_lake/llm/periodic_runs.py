"""Find passages that repeat the same words over and over, and collapse each to its first period.

A run is a stretch of words in which words ``period`` apart are equal and which cannot be made longer. Its
start and the word one period later begin a maximal pair: two equal stretches that differ in the words
before and after them. All such pairs of a text lie in the tree of its longest common prefixes: each
node stands for a repeated string, and two places in different children of a node have exactly that string
in common. The tree is walked from the leaves up, with the places of each node in text order and
labelled by the class of the word on their left. Pairs of different classes whose distance is short enough
for the node's string are the runs; nothing has to be extended.

Places of one string that overlap by half or more repeat with a common period, so that within reach all of
them but the first have the same word on their left. That is why one look to each side of a place finds
its partners, and why a text of n words takes about n * log(n) steps, however it repeats.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_REPEATS = 4
MIN_WORDS = 6
BATCH_WORDS = 1 << 20

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def numbered(texts: list[list[str]]) -> np.ndarray:
    """All words one after the other, each as the place where its text has it first; every text is
    closed by a number of its own, so that nothing matches across texts."""
    out: list[int] = []
    for words in texts:
        out += map({}.setdefault, words, count(len(out)))
        out.append(len(out))
    return np.array(out, np.int64)


class SuffixOrder:
    """The order of all suffixes, found by doubling the number of words that are compared.

    ``rank`` is each suffix's place in the order. ``levels`` has, for 1, 2, 4, ... words, the places whose
    next so many words occur again, and a number that equal ones share.
    """

    def __init__(self, numbers: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.rank = np.zeros(len(numbers), np.int64)
        places, group, keys, step = np.arange(len(numbers)), self.rank, numbers, 1
        while len(places):
            order = np.argsort(group * (len(numbers) + 1) + keys, kind="stable")
            group, keys = group[order], keys[order]
            at = np.arange(len(order))
            new_group = np.concatenate(([True], group[1:] != group[:-1]))
            new = new_group | np.concatenate(([True], keys[1:] != keys[:-1]))
            in_group = at - np.maximum.accumulate(np.where(new_group, at, 0))
            first = np.maximum.accumulate(np.where(new, at, 0))
            rank = (group + in_group)[first]
            self.rank[places[order]] = rank
            again = ~new | np.append(~new[1:], False)
            places = np.sort(places[order[again]])
            group = self.rank[places]
            self.levels.append((places, group))
            keys = self.rank[places + step] if len(places) else places
            step *= 2

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that the suffixes at ``a`` and ``b`` have in common."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            places, group = self.levels[level]
            if len(places):
                i, j = (np.minimum(np.searchsorted(places, x + length), len(places) - 1) for x in (a, b))
                equal = (places[i] == a + length) & (places[j] == b + length) & (group[i] == group[j])
                length += equal.astype(np.int64) << level
        return length


def near_repeats(order: SuffixOrder, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that can be in a run, in suffix order, and what each has in common with the one before.

    A place counts if the same ``shortest`` words occur near enough for the longest match that it has.
    """
    level = min(shortest.bit_length(), len(order.levels)) - 1
    places = order.levels[level][0] if order.levels else order.rank
    places = places[np.argsort(order.rank[places])]
    while len(places) > 1:
        common = np.concatenate(([0], order.common_prefixes(places[:-1], places[1:])))
        longest = np.maximum(common, np.append(common[1:], 0))
        group = np.cumsum(common < shortest)
        in_text = np.lexsort((places, group))
        gap = np.where(np.diff(group[in_text]) == 0, np.diff(places[in_text]), len(order.rank))
        nearest = np.empty(len(places), np.int64)
        nearest[in_text] = np.minimum(np.append(gap, len(order.rank)), np.concatenate(([len(order.rank)], gap)))
        kept = (repeats - 1) * nearest <= longest
        if kept.all():
            return places, common
        places = places[kept]
    return places[:0], places[:0]


def maximal_pairs(numbers: np.ndarray, repeats: int, min_words: int) -> dict[tuple[int, int], int]:
    """``{(start, length): period}`` of all runs, from the tree of common prefixes."""
    shortest = min(max((repeats - 1) * d, min_words - d) for d in range(1, min_words + 1))
    places, common = near_repeats(SuffixOrder(numbers), shortest, repeats)
    left = dict(zip(places.tolist(), numbers[places - 1].tolist()))
    runs: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, length: int) -> None:
        period = second - first
        if length + period >= min_words:
            key = (first, length + period)
            runs[key] = min(period, runs.get(key, period))

    def joined(a: list[int], b: list[int], length: int) -> list[int]:
        """The places of two children of a node, whose maximal pairs are noted."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        reach = length // (repeats - 1)
        for place in small:
            i = bisect_left(large, place - reach)
            if i < len(large) and large[i] < place and left[large[i]] != left[place]:
                pair(large[i], place, length)
            i = bisect_right(large, place)
            while i < len(large) and large[i] - place <= reach and left[large[i]] != left[place]:
                pair(place, large[i], length)
                i += 1
        for place in small:
            insort(large, place)
        return large

    nodes: list[tuple[int, list[int]]] = []  # the open nodes from the root down: common words, places
    child: list[int] = []
    for place, length in zip(places.tolist() + [-1], common.tolist() + [0]):
        while nodes and nodes[-1][0] > length:
            value, inside = nodes.pop()
            child = joined(inside, child, value)
        if nodes and nodes[-1][0] == length:
            nodes[-1] = (length, joined(nodes[-1][1], child, length))
        elif length >= shortest:
            nodes.append((length, child))
        child = [place]
    return runs


def find_runs(texts: list[list[str]], repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """Per list of words, ``(start, length, period)`` of its runs by start, then period."""
    starts = np.cumsum([0] + [len(words) + 1 for words in texts])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = sorted((start, period, length) for (start, length), period in maximal_pairs(numbered(texts), repeats, min_words).items())
    texts_of = np.searchsorted(starts, [start for start, _, _ in found], side="right") - 1
    for text, (start, period, length) in zip(texts_of.tolist(), found):
        out[text].append((start - int(starts[text]), length, period))
    return out


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run has after its first period, joined by one space."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join(words[i] for i in np.flatnonzero(kept))


def collapsed_runs(docs: DataFrame, text: str = "text", repeats: int = MIN_REPEATS,
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` (all columns as a struct), ``runs`` and ``collapsed``: the text with each run cut to its first period.

    A run has at least ``repeats`` periods (3 or more) and ``min_words`` words; ``period`` is its smallest one.
    Words are what stands between white space. Runs may overlap. A NULL or empty text has no runs and an
    empty ``collapsed``. Whole texts are compared; a text's memory grows with its number of words.
    """
    if repeats < 3:
        raise ValueError("a run needs three periods or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, value in enumerate(batch.column(1)):
                texts.append(WORD.findall(value.as_py() or ""))
                size += len(texts[-1])
                if size >= BATCH_WORDS or i == batch.num_rows - 1:
                    found = find_runs(texts, repeats, min_words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[start:i + 1],
                         pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], pa.list_(RUN_TYPE)),
                         pa.array(map(collapse, texts, found), pa.string())], names=["row", "runs", "collapsed"])
                    start, size, texts = i + 1, 0, []

    whole = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    row_type = whole.schema["row"].dataType.simpleString()
    return whole.mapInArrow(run, f"row {row_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
