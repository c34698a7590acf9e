"""Token files against direct encoding, and their index against the keys it was made from."""

import glob
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retail_lake.llm.token_files import (
    BLOCK_END, find_documents, index_token_files, perfect_hash, read_documents, slots, text_encoder, word_encoder,
    write_token_files,
)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: uneven white space, several scripts, control characters and the name of a special token.
TEXTS = ["A plain sentence, isn't it? ", "  two  spaces \n and\tlines \r\n", "", " ", "x", "Größe 日本 語 ünï é", "a\x1c b  c　 d",
         "<|endoftext|> is text", "!!! !", "no-space" * 50, None]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, encoding="utf-8") as file:
        return file.read()


def direct(model, text):
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_are_encoded_as_in_their_text(model, monkeypatch):
    monkeypatch.setattr("retail_lake.llm.token_files.SLICE_CHARS", 40)
    monkeypatch.setattr("retail_lake.llm.token_files.CACHED_WORDS", 20)
    encode = word_encoder(model)
    texts = [t or "" for t in TEXTS] * 2 + [" ".join(t or "" for t in TEXTS)]
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == [direct(model, t) for t in texts]


def test_texts_together_are_encoded_as_each_alone(model, monkeypatch):
    monkeypatch.setattr("retail_lake.llm.token_files.SLICE_CHARS", 300)
    joining = json.loads(model)  # takes line ends into the punctuation before them
    joining["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+[\r\n]*|\s+(?!\S)|\s+"}, "behavior": "Isolated", "invert": False},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
    draw = random.Random(7)  # made-up texts
    signs = ["a", "the", "it's", "é", "日", "7", ".", ",", "!", "\n", "\t", "\x1c", "\xa0", "\u2003", "\u3000", *" " * 8]
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(400)]
    for tokenizer in (model, json.dumps(joining)):
        found = list(text_encoder(tokenizer)(texts))
        alone = Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(raw, "<u4").tolist() for raw in found] == [e.ids for e in alone]


def test_words_of_a_large_vocabulary_are_encoded_once(model, monkeypatch):
    encoded = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

        @classmethod
        def from_str(cls, model):
            return cls(Tokenizer.from_str(model))

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    encode = word_encoder(model)
    texts = [" " + " ".join(map(str, range(i, i + 50_000))) for i in range(0, 300_000, 50_000)]  # made-up words
    first = [encode(t) for t in texts]
    n = len(encoded)
    assert [encode(t) for t in texts] == first
    assert len(encoded) == n


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 20_000])
def test_perfect_hash_gives_each_key_its_own_slot(n):
    h1, h2 = np.random.default_rng(n).integers(0, 1 << 63, (2, n)).astype(np.uint64)
    h1[:n // 3] = 5  # equal first hashes
    table = perfect_hash(h1, h2)
    assert sorted(slots(h1, h2, *table)) == list(range(n))


def test_round_trip_through_files_and_index(spark, tmp_path, model, monkeypatch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [(i * 3, t, "extra") for i, t in enumerate(TEXTS * 4)] + [(None, "no key", "a"), (6, "again", "b"), (6, "again", "b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string").repartition(3)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, model, end_id=50256, shard_bytes=300, compression="none")
    assert len(glob.glob(f"{path}/kind=ids/part-*")) > 2
    index = index_token_files(spark, path, keys_per_bucket=10).cache()
    assert index.count() > 2
    found = sorted(read_documents(find_documents(docs, index), path).collect(), key=lambda r: r.start)

    expected = [(k, [*direct(model, t), 50256]) for k, t, _ in rows]
    assert sorted((str(r.key), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted((str(k), ids) for k, ids in expected)
    keys = [-1 if r.key is None else r.key for r in found]
    assert keys == sorted(keys)
    assert [r.start for r in found] == np.cumsum([0] + [r.n for r in found])[:-1].tolist()
    files = [open(f, "rb").read() for f in sorted(glob.glob(f"{path}/kind=ids/part-*"))]
    blocks = [block for raw in files for block in raw.split(BLOCK_END.encode())[:-1]]
    assert len(blocks) > len(files)
    assert b"".join(block[4:] for block in blocks) == b"".join(r.ids for r in found)

    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr("retail_lake.llm.token_files.BROADCAST_PLACES", 0)
    assert sorted(map(repr, read_documents(find_documents(docs, index), path).collect())) == sorted(map(repr, found))

    unknown = spark.createDataFrame([(i,) for i in range(10_000, 10_500)], "doc_id int")
    assert find_documents(unknown, index).count() == 0


def test_empty_table(spark, tmp_path, model):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, model)
    assert read_documents(find_documents(docs, index_token_files(spark, path)), path).collect() == []


def test_writing_takes_few_texts_at_a_time(spark, tmp_path, model):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    write_token_files(spark.createDataFrame([(1, "one text")], "doc_id int, text string"), str(tmp_path / "few"), model)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000


def test_documents_are_cut_from_one_block_at_a_time(spark, tmp_path, model, capsys):
    docs = spark.createDataFrame([(1, "one text")], "doc_id int, text string")
    path = str(tmp_path / "cut")
    write_token_files(docs, path, model)
    read_documents(find_documents(docs, index_token_files(spark, path)), path).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan
    assert "InArrow" not in plan  # it would be handed all blocks of a file at once
