"""The operators applied to the whole tables of a data folder, one query each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.exact_dedup import with_duplicate_groups
from retail_lake.llm.language import fit_language_model, identify
from retail_lake.llm.main_text import fit_main_text_model, labelled_pages, main_text
from retail_lake.llm.mixing import mix
from retail_lake.llm.neighbours import nearest_neighbours
from retail_lake.llm.repeated_text import repeated_passages
from retail_lake.llm.segmentation import model_bytes, sampled_segmentations
from retail_lake.llm.tables import corpus_table, stored
from retail_lake.llm.token_files import find_documents, index_token_files, read_documents, write_token_files
from retail_lake.llm.url_filter import fit_url_model, judge_urls
from retail_lake.llm.url_labels import labelled_urls
from retail_lake.llm.warc import assemble_captures, read_warc, write_warc
from retail_lake.llm.whitening import whitened_components
from retail_lake.settings import new_scratch_dir


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the equal text that stays, how often the text occurs, and its SHA-256."""
    return (with_duplicate_groups(corpus_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that the training mix takes from it, in training order."""
    return (mix(corpus_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "positions"))


def held_out(key: str = "doc_id"):
    """A fifth of the documents, told by a checksum of their id, is kept out of training."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language as predicted from the text alone."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed: by rule, or as learned from a table of labelled URLs."""
    pages = corpus_table(spark, data_dir, "pages")
    weights = fit_url_model(spark.createDataFrame(labelled_urls(), "url string, verdict string"))
    return (judge_urls(pages.select("page_id", "url"), weights)
            .select("row.page_id", "host", "path", "rule", "verdict", "allow_score"))


def warc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its capture as assembled from WARC files that were written from all pages."""
    path = new_scratch_dir(spark, "warc")
    write_warc(corpus_table(spark, data_dir, "pages"), path)
    captures = stored(assemble_captures(read_warc(spark, path, with_payload=False)).select(
        "capture_id", F.get("metadata", F.lit(0))["page"].cast("long").alias("page_id"), "capture.payload_bytes",
        "capture.payload_digest", "capture.record_type", "capture.refers_to", F.col("capture.target_uri").alias("url")),
        "captures")
    originals = captures.select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"))
    return (captures.join(originals, "refers_to", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type",
                    F.col("original").alias("refers_to"), "url"))


def segmentation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, distinct sampled segmentations of its whole text, and whether they decode to it."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sampled_segmentations(docs, model_bytes()).select(
        "row.doc_id", F.transform("samples", lambda s: F.size(s["pieces"])).alias("n_pieces"), "samples",
        "decoded_sha256", "round_trip")


def neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the text of its article without what surrounds it."""
    model = fit_main_text_model(labelled_pages(400))
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", main_text("html", model).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without the 200-byte strings that occur elsewhere."""
    found = repeated_passages(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, with the figures of the fit."""
    return whitened_components(corpus_table(spark, data_dir, "embeddings"))


def token_files_query(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document, its place and its ids' checksum, as read back from token files through their index.

    ``tokenizer`` is the path of a tokenizer file, by default the byte-level one in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    docs = corpus_table(spark, data_dir, "documents")
    path = new_scratch_dir(spark, "token-files")
    write_token_files(docs, path, model)
    places = find_documents(docs, stored(index_token_files(spark, path), "token-index"))
    return read_documents(places, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
