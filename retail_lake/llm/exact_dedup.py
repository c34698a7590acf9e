"""Exact deduplication by progressive refinement, in DataFrame functions only.

Rows are grouped by byte length, then by a hash of their first characters; only rows whose group
still has company are read in full and grouped by SHA-256. Groups are counted by aggregates with
map-side combining and looked up by equi-joins, so a text with any number of copies is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

PREFIX_CHARS = 256


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Texts that occur in more than one row: ``n_bytes, text_sha256, keep_id, group_size``.

    ``keep_id`` is the largest ``key`` of the group. NULL texts count as empty; a NULL key is kept
    only in a group without any other key. An input without repeated texts gives no rows.
    """
    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("content"))
    rows = rows.select("id", "content", F.octet_length("content").alias("n_bytes"),
                       F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix_hash"))
    sizes = stored(rows.groupBy("n_bytes", "prefix_hash").agg(F.count("*").alias("n")), "text-prefixes")
    shared_lengths = sizes.groupBy("n_bytes").agg(F.sum("n").alias("rows")).filter("rows > 1")
    shared_prefixes = (sizes.join(shared_lengths, "n_bytes", "left_semi")
                       .filter("n > 1").select("n_bytes", "prefix_hash"))
    survivors = rows.join(shared_prefixes, ["n_bytes", "prefix_hash"], "left_semi")
    return (survivors.groupBy("n_bytes", F.sha2("content", 256).alias("text_sha256"))
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def with_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every input row as ``row`` (a struct of all its columns) with its group's decision.

    Columns: ``row, id, keep_id, group_size, kept, text_sha256``. Rows that repeat a key and its
    text share the decision, so all of them are marked as kept when that key stays.
    """
    groups = stored(duplicate_groups(docs, key, text), "duplicate-texts")
    digests = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"),
                          F.sha2(text_or_empty(text), 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (digests.join(groups.drop("n_bytes"), "text_sha256", "left")
            .select("row", "id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text, with the input's columns: the row with the largest key.

    Where a row is repeated with its key, one of the repeated rows stays.
    """
    groups = stored(duplicate_groups(docs, key, text), "duplicate-texts")
    marked = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"),
                         F.sha2(text_or_empty(text), 256).alias("text_sha256"))
    marked = marked.join(groups.select("text_sha256", "keep_id"), "text_sha256", "left")
    single = marked.filter("keep_id IS NULL AND id IS NOT NULL")
    copies = marked.filter("NOT (keep_id IS NULL AND id IS NOT NULL) AND keep_id <=> id")
    return (single.select("row.*")
            .unionByName(copies.groupBy("text_sha256").agg(F.first("row").alias("row")).select("row.*")))
