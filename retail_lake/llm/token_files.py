"""Write documents as files of token ids, and find any document in them by its key.

The files below ``kind=ids`` hold the ids of all documents one after the other as little-endian unsigned
32-bit numbers, in ascending order of the documents' keys over the files in order of their names. A
file consists of blocks of whole documents: the block's number (32 bits, big-endian), its ids, and an end
mark that no ids can contain, so that readers can split files and never hold more than a block. The file
of the same number below ``kind=places`` has a line for every document: two 64-bit hashes of its key, its
block, the number of ids before it in the block and in the file, and its own number of ids.

The index deals keys to buckets. In each one a minimal perfect hash gives every key a slot of its own
without storing keys: a key's slot is the number of set bits before its bit, in the first of several bit
tables where no other key shares that bit. The slot holds a fingerprint that tells unknown keys, and
where the key's documents lie. So a lookup reads one bucket and a few numbers in it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import hand_over_few_rows, stored
from retail_lake.sinks.partitioned import path_exists

SHARD_BYTES = 64 << 20
SLICE_CHARS = 1 << 22
BLOCK_IDS = 1 << 18
BLOCK_END = "\x7f" * 4
CACHED_WORDS = 400_000  # about 150 bytes each; encoding a word anew takes far longer than finding it
WORDS_AT_ONCE = 20_000
KEYS_PER_BUCKET = 100_000
BROADCAST_PLACES = 1_000_000
TABLE_RATIO = 1.5
MIX = np.uint64(0x9E3779B97F4A7C15)

WORD_START = re.compile(r"(?<=\S)(?= )")
BYTES = [chr(c) if c < 128 else "" for c in range(256)]
WHITE, LETTERS = np.array([c.isspace() for c in BYTES]), np.array([c.isalpha() for c in BYTES])
WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()]

PLACE = ["file", "block", "at", "start", "n"]
INDEX = ("bucket int, n_buckets int, sizes array<bigint>, bits binary, ranks binary, fingerprints binary, "
         "starts binary, places binary")


# -- encoding ------------------------------------------------------------------

def slices(text: str) -> Iterator[str]:
    """``text`` cut before spaces that follow a word, into slices of bounded length where it has such spaces."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = WORD_START.search(text, start + SLICE_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def grouped_slices(texts: Iterable[str]) -> Iterator[tuple[list[str], list[bool]]]:
    """The slices of all texts in groups of about ``SLICE_CHARS``, and for each slice whether its text ends there."""
    parts, last, size = [], [], 0
    for text in texts:
        for part in slices(text):
            if size >= SLICE_CHARS:
                yield parts, last
                parts, last, size = [], [], 0
            parts.append(part)
            last.append(False)
            size += len(part)
        last[-1] = True
    if parts:
        yield parts, last


def word_bounds(raw: np.ndarray, starts: np.ndarray, fine: bool) -> np.ndarray:
    """Where the words of some texts begin in their UTF-8 bytes, each with the white space before it.

    ``starts`` are the first bytes of the texts. Only a space that follows something else begins a word; if
    ``fine``, other white space does so too, and a full stop or comma after a letter.
    """
    at = np.flatnonzero(WHITE[raw] if fine else raw == ord(" "))
    at = at[at > 0]
    at = at[~WHITE[raw[at - 1]]]
    wide = np.flatnonzero(raw[at - 1] > 127)  # ends a character of two bytes or more, which may be white space too
    last = [raw[np.maximum(at[wide] - i, 0)].astype(np.int64) for i in (1, 2, 3)]
    pair = last[1] << 8 | last[0]
    at = np.delete(at, wide[np.isin(pair, WIDE_SPACES) | np.isin(last[2] << 16 | pair, WIDE_SPACES)])
    begins = np.zeros(len(raw) + 1, bool)
    begins[at] = begins[starts] = True
    if fine:
        begins[1:-1] |= ((raw[1:] == ord(".")) | (raw[1:] == ord(","))) & LETTERS[raw[:-1]]
    return np.flatnonzero(begins[:-1])


def text_encoder(tokenizer: str) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function from texts to the ids of each as bytes, for a tokenizer that works on bytes and never joins
    the end of a word with the space after it. It looks at each distinct word of about ``SLICE_CHARS`` of
    text once, and remembers the ids of many words."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True  # their names in a text are ordinary text
    widths = np.zeros(encoder.get_vocab_size(), np.int64)
    for piece, i in encoder.get_vocab().items():
        widths[i] = len(piece)  # one character stands for one byte
    pieces = encoder.pre_tokenizer.pre_tokenize_str("a.\nb,") if encoder.pre_tokenizer else []
    fine = len(pieces) == 5  # it never joins letters, punctuation and line ends
    starts = " \n" if fine else " "
    known: dict[str, bytes] = {}  # ids of a word with the white space before it

    def ids(text: str) -> np.ndarray:
        return np.array(encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_words(words: list[str]) -> list[bytes]:
        """The ids of each of some words that begin with white space and do not end in it."""
        text = "".join(words)
        found = ids(text)
        sizes = np.array([len(w) for w in words] if text.isascii() else [len(w.encode()) for w in words])
        ends = np.searchsorted(np.cumsum(widths[found]), np.cumsum(sizes)) + 1
        raw, ends = found.tobytes(), (ends * 4).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def look_up(words: list[str]) -> list[bytes]:
        found = list(map(known.get, words))
        new = [w for w, raw in zip(words, found) if raw is None]
        if new:
            inner = [w for w in new if w[0] in starts and not w[-1].isspace()]
            fresh: dict[str, bytes] = {}
            for i in range(0, len(inner), WORDS_AT_ONCE):
                some = inner[i:i + WORDS_AT_ONCE]
                fresh.update(zip(some, encode_words(some)))
            found = [(fresh.get(w) or ids(w).tobytes()) if raw is None else raw for w, raw in zip(words, found)]
            if len(known) + len(new) > CACHED_WORDS:
                for word in list(known)[:CACHED_WORDS // 2]:  # the older half
                    del known[word]
            known.update(zip(words, found))  # also those just dropped, as they are in use
        return found

    def encode_parts(parts: list[str]) -> list[bytes]:
        _, offsets, data = pa.array(parts, pa.large_string()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(parts) + 1]
        if not offsets[-1]:
            return [b""] * len(parts)
        begins = word_bounds(np.frombuffer(data, np.uint8)[:offsets[-1]], offsets, fine)
        ends = np.append(begins, offsets[-1])
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(ends), data).dictionary_encode()
        encoded = pa.array(look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        _, places, raw = encoded.buffers()
        cuts = np.frombuffer(places, np.int64)[np.searchsorted(ends, offsets)].tolist()
        return [raw[start:end].to_pybytes() for start, end in zip(cuts, cuts[1:])]

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        begun = []
        for parts, last in grouped_slices(texts):
            for raw, done in zip(encode_parts(parts), last):
                begun.append(raw)
                if done:
                    yield b"".join(begun)
                    begun = []

    return encode


def word_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """``text_encoder`` for one text at a time."""
    encode = text_encoder(tokenizer)
    return lambda text: b"".join(encode([text]))


def key_hashes(key: Column) -> list[Column]:
    """Two 64-bit hashes of a key's text; together they stand for the key."""
    text = F.coalesce(key.cast("string"), F.lit("\0"))
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("key"), text).alias("h2")]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text", shard_bytes: int = SHARD_BYTES, compression: str = "lz4") -> None:
    """Encode every whole text, end it with ``end_id``, and write all ids below ``path`` in ascending key order.

    ``tokenizer`` is the content of a tokenizer file; ids must stay below 2**24. A NULL text is empty,
    a NULL key comes first, rows that share a key are all written, in an order fixed by their texts. A
    file holds the documents of about ``shard_bytes`` of text; ``compression`` may be any that Spark's text
    files have, or "none". An empty table gives an empty folder.
    """
    hand_over_few_rows(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = docs.select(F.col(key).alias("key"), *key_hashes(F.col(key)), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_files = int(size // shard_bytes) + 1
    dealt = rows.repartitionByRange(n_files, "key").sortWithinPartitions("key", F.xxhash64("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        in_file = block = 0
        for batch in batches:
            hashes = [batch.column(i).to_pylist() for i in (0, 1)]
            ids, lines, in_block = [], [], 0
            for i, encoded in enumerate(encode_texts(v.as_py() for v in batch.column(2))):
                ids += (encoded, end)
                n = len(ids[-2]) // 4 + 1
                lines.append(f"{hashes[0][i]} {hashes[1][i]} {block} {in_block} {in_file} {n}")
                in_block, in_file = in_block + n, in_file + n
                if in_block >= BLOCK_IDS or i == batch.num_rows - 1:
                    values = [b"".join((block.to_bytes(4, "big"), *ids)), "\n".join(lines).encode()]
                    yield pa.RecordBatch.from_pydict({"kind": ["ids", "places"], "block": [block, block], "value": pa.array(values, pa.binary())})
                    ids, lines, in_block, block = [], [], 0, block + 1

    parts = dealt.select("h1", "h2", "text").mapInArrow(encode, "kind string, block bigint, value binary")
    (parts.sortWithinPartitions("kind", "block").select("kind", F.col("value").cast("string").alias("value"))
     .write.partitionBy("kind").option("lineSep", BLOCK_END).option("compression", compression).text(path))


def file_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """``file, value``: the blocks of all files of one kind, with the number in each file's name."""
    if not path_exists(spark, f"{path}/kind={kind}"):
        return spark.createDataFrame([], "file bigint, value string")
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    return spark.read.option("lineSep", BLOCK_END).text(f"{path}/kind={kind}").select(number.alias("file"), "value")


# -- index ---------------------------------------------------------------------

def bit_places(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each key's bit in the table of a level."""
    x = h1 + h2 * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(32))) * MIX
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Bit tables for distinct keys: their sizes, all bits in words of 64, and the bits set before each word."""
    sizes, tables = [], []
    while len(h1):
        size = -(-int(TABLE_RATIO * len(h1) + 1) // 64) * 64
        at = bit_places(h1, h2, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        tables.append(alone)
        h1, h2 = h1[~alone[at]], h2[~alone[at]]
    bits = np.packbits(np.concatenate(tables or [np.zeros(0, bool)]), bitorder="little").view("<u8")
    set_bits = np.bitwise_count(bits).astype(np.int64)
    return sizes, bits, (np.cumsum(set_bits) - set_bits).astype("<u4")


def slots(h1: np.ndarray, h2: np.ndarray, sizes: list[int], bits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Each key's slot; -1 for some keys that the tables were not made from, any slot for others."""
    found = np.full(len(h1), -1, np.int64)
    open_, before = np.arange(len(h1)), 0
    for level, size in enumerate(sizes):
        at = bit_places(h1[open_], h2[open_], level, size) + before
        word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        below = word & ((np.uint64(1) << bit) - np.uint64(1))
        found[open_[hit]] = (ranks[at >> 6] + np.bitwise_count(below))[hit]
        open_, before = open_[~hit], before + size
    return found


def index_token_files(spark: SparkSession, path: str, keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """The index of all token files below ``path``: a row per bucket. Store it as a table to look up keys later.

    Keys are expected to be mostly unique: a bucket holds the places of about ``keys_per_bucket`` keys.
    """
    numbers = F.split("line", " ")
    places = file_rows(spark, path, "places").select("file", F.explode(F.split("value", "\n")).alias("line")).select(
        "file", *(numbers[i].cast("bigint").alias(name) for i, name in enumerate(("h1", "h2", "block", "at", "start", "n"))))
    places = stored(places, "token-places")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # there is one row per file
    before = places.groupBy("file").agg(F.sum("n").alias("ids")).select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    places = places.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")
    n_buckets = places.count() // keys_per_bucket + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["h1", "h2", "file", "start"])
        h1, h2 = (rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        first = np.flatnonzero(np.concatenate(([True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))))
        counts = np.diff(np.append(first, len(rows)))
        sizes, bits, ranks = perfect_hash(h1[first], h2[first])
        slot = slots(h1[first], h2[first], sizes, bits, ranks)
        by_slot = np.argsort(slot)
        starts = np.concatenate(([0], np.cumsum(counts[by_slot])))
        order = np.repeat(first[by_slot] - starts[:-1], counts[by_slot]) + np.arange(len(rows))
        raw = lambda values, kind: np.ascontiguousarray(values).astype(kind).tobytes()
        return pd.DataFrame({
            "bucket": [int(rows["bucket"].iloc[0])], "n_buckets": [n_buckets], "sizes": [sizes], "bits": [raw(bits, "<u8")],
            "ranks": [raw(ranks, "<u4")], "fingerprints": [raw(h2[first][by_slot], "<u4")], "starts": [raw(starts, "<u4")],
            "places": [raw(rows[PLACE].to_numpy()[order], "<i8")]})

    return places.withColumn("bucket", F.pmod("h1", F.lit(n_buckets)).cast("int")).groupBy("bucket").applyInPandas(build, INDEX)


def find_documents(keys: DataFrame, index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Where the documents of each key lie; keys that no document has give no row.

    ``key, file, block, at, start, n``: the document's block, the number of ids before it in the block and
    over all files, and its own number of ids.
    A key that occurs in many rows of ``keys`` counts once. An unknown key is taken for another one
    once in four billion times.
    """
    n_buckets = F.broadcast(index.select(F.col("n_buckets").alias("of")).limit(1))
    asked = (keys.select(F.col(key).alias("key")).distinct().select("key", *key_hashes(F.col("key")))
             .join(n_buckets).withColumn("bucket", F.pmod("h1", "of").cast("int")).drop("of"))
    key_type = keys.select(key).schema[0].dataType.simpleString()

    def look_up(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        if not len(table) or not len(asked):
            return pd.DataFrame({c: [] for c in ("key", *PLACE)})
        row = table.iloc[0]
        read = lambda name, kind: np.frombuffer(row[name], kind)
        h1, h2 = (asked[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        slot = slots(h1, h2, list(row["sizes"]), read("bits", "<u8"), read("ranks", "<u4"))
        known = (slot >= 0) & (read("fingerprints", "<u4")[slot] == h2.astype(np.uint32))
        starts = read("starts", "<u4").astype(np.int64)
        first, counts = starts[slot[known]], np.diff(starts)[slot[known]]
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        places = pd.DataFrame(read("places", "<i8").reshape(-1, len(PLACE))[at], columns=PLACE)
        return places.assign(key=asked["key"][known].repeat(counts).to_numpy())[["key", *PLACE]]

    return (asked.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInPandas(look_up, f"key {key_type}, " + ", ".join(f"{c} bigint" for c in PLACE)))


def read_documents(places: DataFrame, path: str) -> DataFrame:
    """``key, start, n, ids`` for the places that ``find_documents`` gives: ``start`` counts the ids of all
    documents before it, ``ids`` are the raw bytes of the document's own.

    A task holds one block at a time, with the places asked for in it, and cuts documents from it one by one. Up to a million places go to all
    executors, so that the files are read without a shuffle; more of them are joined by file and block.
    """
    spark = places.sparkSession
    places = stored(places, "token-places-found")
    raw = F.col("value").cast("binary")
    blocks = file_rows(spark, path, "ids").select(
        "file", F.conv(F.hex(F.substring(raw, 1, 4)), 16, 10).cast("bigint").alias("block"), raw.alias("ids"))
    wanted = places.groupBy("file", "block").agg(F.collect_list(F.struct("key", "at", "start", "n")).alias("wanted"))
    if places.count() <= BROADCAST_PLACES:  # 40 bytes each
        wanted = F.broadcast(wanted)

    return (blocks.join(wanted, ["file", "block"]).select("ids", F.explode("wanted").alias("place"))
            .select("place.key", "place.start", "place.n",
                    F.substring("ids", F.col("place.at").cast("int") * 4 + 5, F.col("place.n").cast("int") * 4).alias("ids")))
