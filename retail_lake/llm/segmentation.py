"""Sample distinct SentencePiece segmentations of texts, and decode pieces back to text.

A text's lattice has a node per character and an edge per vocabulary piece. Following the edges by
their conditional probability gives one segmentation. To get k different ones, each set of
segmentations that share a beginning carries the Gumbel-perturbed log-probability of its best member:
the search always continues in the set with the largest value, so the k segmentations come out in the
order of Gumbel top-k sampling without replacement. No piece crosses the start of a word, so equal words
share their part of the lattice. Random numbers are seeded by the row's key.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tables import hand_over_few_rows

N_SAMPLES = 2
BATCH_CHARS = 700_000
PART_WORDS = 10_000
WALK_WORDS = 40_000
KNOWN_WORDS = 100_000
STEPS = 128
MOST_LUCK = 37.0  # no draw puts a Gumbel variable further above its log-probability
UNITS = re.compile(r" *[^ \n]+|\n| +")
ODD = np.uint64(0x9E3779B97F4A7C15)
EVEN_OUT = np.uint64(pow(int(ODD), -1, 1 << 64))
SEEN_SHIFT = np.uint64(64 - 18)
MODEL_FILE = "piece_bpe_32k.model"
NO_TEXT = hashlib.sha256(b"").hexdigest()

SAMPLES = "array<struct<pieces:array<int>,log_prob:double,inclusion:double>>"


def substring_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors from which the hash of any substring follows."""
    powers = np.multiply.accumulate(np.full(len(codes) + 1, ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + ODD) * powers[:-1], dtype=np.uint64)))
    return sums, np.multiply.accumulate(np.full(len(codes) + 1, EVEN_OUT))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def units(text: str) -> list[str]:
    """The words of a text with the spaces before them, and its line breaks. Joined, they are the text."""
    if "  " in text or " \n" in text or "\0" in text or text[-1:] == " ":
        return UNITS.findall(text)
    return list(filter(None, text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")))  # the same, but faster


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


def extended(array: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``array`` followed by ``more``. The result has room behind it, so that the next call need not copy it."""
    size, room = len(array) + len(more), array.base
    if not isinstance(room, np.ndarray) or len(room) < size:
        room = np.empty(2 * size, array.dtype)
        room[:len(array)] = array
    room[len(array):size] = more
    return room[:size]


class Vocabulary(NamedTuple):
    """Per piece length the sorted hashes of the pieces with their ids and log-probabilities, and which
    first bits any of the hashes has; and each piece's text in UTF-8."""

    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    spelling: list[bytes]
    first_byte: int
    byte_log_prob: float


def piece_tables(pieces: dict[str, tuple[int, float]]) -> list[tuple[np.ndarray, ...]]:
    """The tables of a vocabulary, from each piece's id and log-probability."""
    by_length: dict[int, list[tuple[int, int, float]]] = {}
    for piece, (i, log_prob) in pieces.items():
        codes = code_points(piece)
        by_length.setdefault(len(codes), []).append((int(substring_hashes(codes)[0][-1]), i, log_prob))
    tables = []
    for length in range(1, max(by_length) + 1):
        found, ids, log_prob = zip(*sorted(by_length.get(length, [(0, 0, 0.0)])))
        hashes = np.array(found, np.uint64)
        seen = np.zeros(1 << 18, bool)
        seen[hashes >> SEEN_SHIFT] = True
        tables.append((hashes, np.array(ids), np.array(log_prob), seen))
    return tables


def read_vocabulary(model: bytes) -> Vocabulary:
    """A merge-based model ranks its pieces; their probabilities are taken from Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    n = processor.get_piece_size()
    log_prob = -np.log(np.arange(n) + 10.0)
    log_prob -= np.log(np.exp(log_prob).sum())
    ordinary = [i for i in range(n) if not (processor.is_control(i) or processor.is_unknown(i)
                                            or processor.is_byte(i) or processor.is_unused(i))]
    tables = piece_tables({processor.id_to_piece(i).replace("▁", " "): (i, log_prob[i]) for i in ordinary})
    spelling = [bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i)
                else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
    return Vocabulary(tables, spelling, next(i for i in range(n) if processor.is_byte(i)), float(log_prob[-1] - np.log(256)))


class Lattice:
    """The lattices of a list of distinct words, with a node before each character and one at the end.

    Edges are ordered by their node, so that those of a node lie between ``first`` of it and of the next.
    ``next`` is the node to which an edge leads, -1 at the end of the word.
    ``share`` is an edge's probability at its node, ``others`` that of the node's other edges.
    """

    def __init__(self, units: list[str], vocabulary: Vocabulary):
        sizes = np.array([len(u) for u in units])
        self.start = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
        self.text = text = code_points("\0".join(units) + "\0")
        self.left = left = np.repeat(self.start + sizes, sizes + 1) - np.arange(len(text))
        sums, back = substring_hashes(text)
        scale = back * ODD
        at = np.arange(len(text))
        degree = np.zeros(len(text), np.int64)  # also the place of a node's next edge among its edges
        edges = []

        def add(node: np.ndarray, length: int, ids: np.ndarray | int, log_prob: np.ndarray | float) -> None:
            edges.append((node, degree[node], length, ids, log_prob))
            degree[node] += 1

        for i, (hashes, ids, log_prob, seen) in enumerate(vocabulary.tables):
            at = at[left[at] > i]
            found = (sums[at + i + 1] - sums[at]) * scale[at]
            maybe = np.flatnonzero(seen[found >> SEEN_SHIFT])  # few substrings are pieces
            found = found[maybe]
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[place] == found
            place = place[hit]
            add(at[maybe[hit]], i + 1, ids[place], log_prob[place])
            if i == 0:
                add(np.flatnonzero((left > 0) & (degree == 0)), 1, -1, vocabulary.byte_log_prob)  # spelled in bytes
        self.first = np.concatenate(([0], np.cumsum(degree)))
        node = np.repeat(np.arange(len(text)), degree)
        self.next, self.ids, log_prob = np.empty(len(node), np.int64), np.empty(len(node), np.int32), np.empty(len(node))
        for start, place, length, ids, weight in edges:
            at = self.first[start] + place
            self.next[at], self.ids[at], log_prob[at] = np.where(left[start] > length, start + length, -1), ids, weight
        self.share, self.others = np.empty(len(node)), np.empty(len(node))
        self.weigh(node, log_prob)
        total = np.cumsum(self.share)
        self.upto = total - (total - self.share)[self.first[node]]

    def weigh(self, node: np.ndarray, log_prob: np.ndarray) -> None:
        """Turn log-probabilities of pieces into those of edges, from the words' ends on."""
        rest = np.zeros(len(self.text))
        distance = self.left[node]
        # Small numbers are sorted digit by digit.
        order = np.argsort(distance.astype(np.uint16) if distance.max(initial=0) < 1 << 16 else distance, kind="stable")
        bounds = np.searchsorted(distance[order], np.arange(1, distance.max(initial=0) + 2))
        for low, high in zip(bounds[:-1], bounds[1:]):
            at = order[low:high]
            mine = node[at]
            new = np.concatenate(([True], mine[1:] != mine[:-1]))
            starts, group = np.flatnonzero(new), np.cumsum(new) - 1
            ahead = log_prob[at] + rest[self.next[at]]  # the last node, where nothing is left, stands for all ends
            most = np.maximum.reduceat(ahead, starts)
            chance = np.exp(ahead - most[group])
            total = np.add.reduceat(chance, starts)
            rest[mine[starts]] = most + np.log(total)
            # Beside the likeliest edge, the others are added up alone: a difference would lose small ones.
            best = chance == 1
            few = np.add.reduceat(np.where(best, 0, chance), starts) + np.add.reduceat(best.astype(float), starts) - 1
            self.share[at] = chance / total[group]
            self.others[at] = np.where(best, few[group], total[group] - chance) / total[group]

    @classmethod
    def of_many(cls, units: list[str], vocabulary: Vocabulary, known: Lattice | None = None) -> Lattice:
        """The lattices of many words, after those of ``known``, which grows. They are built part by part:
        small tables stay in the processor's cache."""
        for i in range(0, len(units), PART_WORDS):
            part = cls(units[i:i + PART_WORDS], vocabulary)
            if known is None:
                known = part
                continue
            nodes, edges = len(known.text), len(known.share)
            part.start += nodes
            part.next[part.next >= 0] += nodes
            part.first = part.first[1:] + edges
            for name in ("start", "first", "text", "left", "next", "ids", "share", "others", "upto"):
                setattr(known, name, extended(getattr(known, name), getattr(part, name)))
        return known

    def keep(self, words: np.ndarray) -> None:
        """Keep the lattices of some words only, given by their numbers; these follow one another from 0 on."""
        start, ends = self.start[words], np.append(self.start[1:], len(self.text))[words]
        sizes, low, high = ends - start, self.first[start], self.first[ends]
        nodes, edges = ranges(start, sizes), ranges(low, high - low)
        self.start = np.cumsum(sizes) - sizes
        self.first = np.concatenate(([0], np.cumsum(np.diff(self.first)[nodes])))
        ahead = self.next[edges]
        self.next = np.where(ahead < 0, -1, ahead + np.repeat(self.start - start, high - low))
        self.text, self.left = self.text[nodes], self.left[nodes]
        for name in ("ids", "share", "others", "upto"):
            setattr(self, name, getattr(self, name)[edges])

    def walk(self, nodes: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow random edges from ``nodes`` to the ends of their words.

        ``places`` are the words' places in their texts; with the texts' seeds they fix the choices.
        The edges of one word after the other, and each word's number of edges.
        """
        steps, words, sizes = [], np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        while len(nodes):
            going = np.flatnonzero(nodes >= 0)
            nodes, words, places, seeds = nodes[going], words[going], places[going], seeds[going]
            draws = uniform(seeds, places + (len(steps) << 40))
            edges, last = self.first[nodes], self.first[nodes + 1] - 1
            higher = np.flatnonzero((draws > self.upto[edges]) & (edges < last))
            while len(higher):
                edges[higher] += 1
                higher = higher[(draws[higher] > self.upto[edges[higher]]) & (edges[higher] < last[higher])]
            steps.append((words, edges))
            sizes[words] += 1
            nodes = self.next[edges]
        start, path = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int64)
        for step, (words, edges) in enumerate(steps):
            path[start[words] + step] = edges
        return path, sizes


def uniform(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on seed and counter alone."""
    x = (counters.astype(np.uint64) + np.uint64(1)) * ODD
    x += seeds
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return (x >> np.uint64(12)) * 2.0 ** -52 + 2.0 ** -54


class Search:
    """The open sets of one text's segmentations, by the perturbed log-probability of their best member."""

    def __init__(self, seed: np.ndarray, k: int):
        self.seed, self.k, self.since, self.used = seed, k, 0, []
        self.value = -np.log(-np.log(uniform(seed, np.array([1 << 62]))))[0]
        self.queue: list[tuple] = []
        self.found: list[tuple[np.ndarray, float]] = []
        self.head, self.rest = np.zeros(0, np.int64), None

    def branch(self, lattice: Lattice, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enter the best open set by another edge; from where the rest of the text is to be walked."""
        key, of, self.since, self.used = heapq.heappop(self.queue)
        self.value = -key
        path = self.found[of][0]
        before = path[:self.since]
        word = np.count_nonzero(lattice.next[before] < 0)
        node = np.searchsorted(lattice.first, path[self.since], side="right") - 1
        first, end = lattice.first[node:node + 2]
        chances = lattice.share[first:end].copy()
        chances[np.array(self.used) - first] = 0
        draw = uniform(self.seed, np.array([len(self.found) << 58]))[0] * chances.sum()
        edge = int(min(np.searchsorted(np.cumsum(chances), draw, side="right"), np.flatnonzero(chances)[-1]))
        chances[edge] = 0
        self.head, self.rest = np.append(before, first + edge), chances.sum()
        return np.append(lattice.next[first + edge], starts[word + 1:]), np.arange(word, len(starts))


def settle(lattice: Lattice, searches: list[Search], tails: list[np.ndarray]) -> None:
    """Keep the segmentation of each text that ends in its ``tail``, and queue the sets that leave its path.

    A set that leaves later is part of all that is likely before it. So the steps are looked at in
    order, until no later set can be among those that a search still reaches.
    """
    paths = [np.concatenate((s.head, tail)) for s, tail in zip(searches, tails)]
    ends = np.cumsum([len(p) for p in paths])
    edges, starts = np.concatenate(paths), np.append(0, ends[:-1])
    logs = np.log(lattice.share[edges])
    log_probs = np.add.reduceat(logs, starts)
    k, n = searches[0].k, len(searches[0].found)
    for search, path, log_prob in zip(searches, paths, log_probs.tolist()):
        search.found.append((path, log_prob))
    seeds, values = np.concatenate([s.seed for s in searches]), np.array([s.value for s in searches])
    before = np.array([logs[start:start + s.since].sum() for s, start in zip(searches, starts.tolist())])
    low, going, size = starts + np.array([s.since for s in searches]), np.arange(len(searches)), STEPS
    while len(going):
        at = low[:, None] + np.arange(size)
        inside = at < ends[going, None]
        at = np.where(inside, at, 0)
        upto = before[:, None] + np.cumsum(np.where(inside, logs[at], 0), axis=1)
        others = lattice.others[edges[at]]
        if size == STEPS:
            others[:, 0] = [o if s.rest is None else s.rest for s, o in zip(searches, others[:, 0])]
        steps = at - starts[going, None]
        with np.errstate(divide="ignore"):
            mass = np.concatenate((before[:, None], upto[:, :-1]), axis=1) + np.log(np.where(inside, others, 0))
        luck = -np.log(uniform(seeds[going, None], steps + ((n + 1) << 52)))
        keys = mass - np.log(np.exp(mass - values[going, None]) + luck)  # Gumbel variables below the value
        best = np.argpartition(-keys, k, axis=1)[:, :k + 1]  # no more than these can be reached
        found = zip(*(np.take_along_axis(x, best, axis=1).tolist() for x in (keys, steps, edges[at])))
        more = []
        for i, rows in zip(going.tolist(), found):
            search = searches[i]
            for key, step, edge in zip(*rows):
                if key > -np.inf:
                    heapq.heappush(search.queue, (-key, n, step, [*(search.used if step == search.since else []), edge]))
            more.append(-heapq.nsmallest(k + 1, search.queue)[-1][0] if len(search.queue) > k else -np.inf)
        open_ = (low + size < ends[going]) & (upto[:, -1] + MOST_LUCK > more)
        low, going, before, size = low[open_] + size, going[open_], upto[open_, -1], 2 * size


def sample_texts(lattice: Lattice, texts: list[np.ndarray], seeds: np.ndarray, k: int) -> list[list[tuple]]:
    """Per text (an array of word numbers), ``(edges, log_prob, inclusion)`` of up to ``k`` segmentations.

    The texts advance together, so that each step of the walk is one operation for all of them.
    """
    starts = [lattice.start[words] for words in texts]
    searches = [Search(seeds[i:i + 1], k) for i in range(len(texts))]
    going = [(i, s, np.arange(len(s))) for i, s in enumerate(starts)]
    for turn in range(k):
        sizes = [len(nodes) for _, nodes, _ in going]
        if not sizes:
            break
        salts = np.repeat(seeds[[i for i, _, _ in going]] + np.uint64(turn * int(EVEN_OUT) % (1 << 64)), sizes)
        path, steps = lattice.walk(np.concatenate([nodes for _, nodes, _ in going]),
                                   np.concatenate([words for _, _, words in going]), salts)
        ends = np.cumsum(steps)[np.cumsum(sizes) - 1]
        settle(lattice, [searches[i] for i, _, _ in going], np.split(path, ends[:-1]))
        going = [(i, *s.branch(lattice, starts[i])) for i, s in enumerate(searches) if s.queue] if turn < k - 1 else []
    out = []
    for search in searches:
        limit = -search.queue[0][0] if search.queue else -np.inf
        out.append([(path, log_prob, -np.expm1(-np.exp(min(log_prob - limit, 50.0)))) for path, log_prob in search.found])
    return out


def piece_ids(lattice: Lattice, edges: np.ndarray, first_byte: int, sizes: list[int] | None = None) -> np.ndarray:
    """The ids of edges; characters that are no pieces become bytes. ``sizes``, the numbers of edges of
    several segmentations in a row, are changed to their numbers of ids."""
    ids = lattice.ids[edges]
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids
    node = np.searchsorted(lattice.first, edges[missing], side="right") - 1
    spelled = [np.frombuffer(chr(c).encode("utf-8", "surrogatepass"), np.uint8) for c in lattice.text[node]]
    widths = np.ones(len(ids), int)
    widths[missing] = [len(s) for s in spelled]
    if sizes is not None:
        upto = np.concatenate(([0], np.cumsum(widths)))[np.cumsum([0, *sizes])]
        sizes[:] = np.diff(upto).tolist()
    out = np.repeat(ids, widths)
    out[np.repeat(ids < 0, widths)] = np.concatenate(spelled).astype(np.int32) + first_byte
    return out


def speller(spelling: list[bytes]) -> Callable[[np.ndarray], tuple[bytes, np.ndarray]]:
    """A function from piece ids to the bytes that they stand for, and where each piece ends in them."""
    letters = np.frombuffer(b"".join(spelling), np.uint8)
    widths = np.array([len(piece) for piece in spelling])
    starts = np.cumsum(widths) - widths

    def spell(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        n = widths[ids]
        ends = np.cumsum(n)
        at = np.repeat(starts[ids] - ends + n, n)
        at += np.arange(len(at))
        return letters[at].tobytes(), ends

    return spell


def model_bytes(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def sampled_segmentations(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                          k: int = N_SAMPLES, seed: int = 0) -> DataFrame:
    """``row`` (all columns as a struct) and ``samples``: up to ``k`` distinct segmentations per text.

    Every sample is decoded again: ``round_trip`` tells whether all of them give the text, and
    ``decoded_sha256`` is the digest of what the first one gives.
    Each sample has its piece ids, its log-probability and its chance of being among the samples. A
    text with fewer segmentations gives them all; a NULL or empty text has one, without pieces. Rows
    that repeat key and text get equal samples.
    """
    hand_over_few_rows(docs.sparkSession)
    vocabulary = read_vocabulary(model)
    spell = speller(vocabulary.spelling)
    shape = pa.list_(pa.struct([("pieces", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())]))

    numbers = lattice = uses = None  # a task keeps the lattices of words that it has seen

    def encode(texts: list[str], seeds: np.ndarray) -> list[pa.Array]:
        nonlocal numbers, lattice, uses
        if numbers is None:
            numbers, uses = defaultdict(count().__next__), np.zeros(0)
        elif len(numbers) > KNOWN_WORDS:  # frequent words stay
            often = np.sort(np.argpartition(-uses, KNOWN_WORDS // 2)[:KNOWN_WORDS // 2])
            known = list(numbers)
            numbers = defaultdict(count(len(often)).__next__, {known[i]: n for n, i in enumerate(often.tolist())})
            lattice.keep(often)
            uses = uses[often] / 2
        n_known = len(numbers)
        words = [np.array(list(map(numbers.__getitem__, units(f" {t}" if t else ""))), int) for t in texts]
        if len(numbers) > n_known:
            lattice = Lattice.of_many(list(islice(numbers, n_known, None)), vocabulary, lattice)
        now = np.bincount(np.concatenate(words), minlength=len(numbers)).astype(float)
        now[:len(uses)] += uses
        uses = now
        filled = np.flatnonzero([len(w) > 0 for w in words])
        counts, scores, digests, equal = np.ones(len(words), int), [[(0.0, 1.0)]] * len(words), [NO_TEXT] * len(words), [True] * len(words)
        pieces, sizes = [], [[0]] * len(words)
        for some in np.split(filled, np.flatnonzero(np.diff(np.cumsum([len(words[i]) for i in filled]) // WALK_WORDS)) + 1):
            if not len(some):
                continue
            found = sample_texts(lattice, [words[i] for i in some], seeds[some], k)
            n_ids = [len(edges) for samples in found for edges, _, _ in samples]
            pieces.append(piece_ids(lattice, np.concatenate([edges for samples in found for edges, _, _ in samples]),
                                    vocabulary.first_byte, n_ids))
            back, ends = spell(pieces[-1])
            ends = iter(ends[np.cumsum(n_ids) - 1].tolist())
            n_ids, start = iter(n_ids), 0
            for i, samples in zip(some.tolist(), found):
                raw, counts[i] = texts[i].encode(), len(samples)
                sizes[i], scores[i] = list(islice(n_ids, len(samples))), [s[1:] for s in samples]
                for j, end in enumerate(islice(ends, len(samples))):
                    decoded = back[start + 1:end]  # the text begins with a space that no one wrote
                    if j == 0:
                        digests[i] = hashlib.sha256(decoded).hexdigest()
                    equal[i] &= decoded == raw
                    start = end
        offsets = lambda n: pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
        scores = np.array([s for some in scores for s in some])
        rows = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets([n for some in sizes for n in some]), pa.array(np.concatenate([np.zeros(0, np.int32), *pieces]), pa.int32())),
             pa.array(scores[:, 0]), pa.array(scores[:, 1])], fields=list(shape.value_type))
        return [pa.ListArray.from_arrays(offsets(counts), rows), pa.array(digests, pa.string()), pa.array(equal, pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, seeds = batch.column(0).field(place), batch.column(1)
            start = size = 0
            for i in range(batch.num_rows):
                size += len(texts[i].as_py() or "")
                if size >= BATCH_CHARS or i == batch.num_rows - 1:
                    some = slice(start, i + 1)
                    found = encode([t or "" for t in texts[some].to_pylist()], seeds[some].to_numpy().view(np.uint64))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[some], *found],
                                                     names=["row", "samples", "decoded_sha256", "round_trip"])
                    start, size = i + 1, 0

    place = docs.columns.index(text)  # texts are sent to the tasks once, within their rows
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("seed"))
    row_type = whole.schema["row"].dataType.simpleString()
    return whole.mapInArrow(run, f"row {row_type}, samples {SAMPLES}, decoded_sha256 string, round_trip boolean")


def decoded(pieces: Column, model: bytes) -> Column:
    """The text that an array of piece ids stands for."""
    @F.pandas_udf("string")
    def decode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for ids in series:
            yield ids.map(lambda p: processor.decode(p.tolist()) if p is not None else None)

    return decode(pieces)
