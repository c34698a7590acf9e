"""Write pages as WARC captures and assemble captures from the records of WARC files.

A capture is a transaction of several records: the response (or a revisit, when the same payload is
stored already), the request and metadata. The records may lie anywhere in a file and name each other
in ``WARC-Concurrent-To``; joins on those identifiers bring them together in one nested row.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored
from retail_lake.settings import DEFAULT_RUN_TS

PAGES_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_FIELDS = ("record_id string, record_type string, concurrent_to array<string>, refers_to string, "
                 "target_uri string, fields map<string,string>, payload_bytes bigint, payload_digest string, "
                 "payload binary")


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32: each 5 hexadecimal digits make 4 characters."""
    def characters(bits: Column) -> Column:
        return F.concat(*(F.substr(F.lit(BASE32), F.shiftright(bits, 5 * k).bitwiseAND(31) + 1, F.lit(1))
                          for k in (3, 2, 1, 0)))

    def encoded(digest: Column) -> Column:
        fives = F.transform(F.sequence(F.lit(0), F.lit(7)),
                            lambda i: F.conv(F.substr(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
        return F.concat_ws("", F.transform(fives, characters))

    # As the element of an array, the digest is computed once and not at each use.
    return F.transform(F.array(F.sha1(content)), encoded)[0]


def warc_record(headers: dict[str, Column | str], block: Column) -> Column:
    """The text of a record up to the first of its two closing line ends; NULL headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.concat(
        F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
               min_revisit_bytes: int = 0, pages_per_file: int = PAGES_PER_FILE,
               captured_at: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Write a request, a response or revisit, and a metadata record per page as gzipped WARC files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the smallest key is
    the response and the others revisit it. A NULL payload is empty; a NULL URL has no target header;
    line ends inside a URL are percent-encoded. Rows repeated in full become one capture.
    """
    rows = pages.select(F.col(key).cast("string").alias("page"), F.col(key).alias("order"),
                        F.regexp_replace(F.regexp_replace(F.col(url), "\r", "%0D"), "\n", "%0A").alias("uri"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.select("*", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("n_bytes"))

    def record_id(part: str, row: str = "") -> Column:
        name = F.md5(F.concat_ws("\n", F.lit(part), *(F.coalesce(F.col(row + c), F.lit("")) for c in ("page", "uri")), "digest"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    firsts = (rows.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min(F.struct("order", "page", "uri")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first"))
    joined = rows.join(firsts, "digest", "left")
    own, first = record_id("response"), record_id("response", "first.")
    revisit = F.col("first").isNotNull() & (own != first)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    common = {"WARC-Target-URI": F.col("uri"), "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")}
    host = F.regexp_extract("uri", "://([^/?#]*)", 1)
    target = F.regexp_extract("uri", "://[^/?#]*([^#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                       F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    records = F.array(
        warc_record({"WARC-Type": "request", "WARC-Record-ID": record_id("request"), **common, "WARC-Concurrent-To": own,
                     "Content-Type": "application/http; msgtype=request"}, F.coalesce(request, F.lit("GET / HTTP/1.1\r\n\r\n"))),
        warc_record({"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
                     "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                     "WARC-Refers-To": F.when(revisit, first), "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
                     "Content-Type": "application/http; msgtype=response"},
                    F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))),
        warc_record({"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata"), **common, "WARC-Concurrent-To": own,
                     "Content-Type": "application/warc-fields"},
                    F.concat(F.lit("page: "), F.coalesce("page", F.lit("")), F.lit("\r\n"))))
    (joined.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * pages_per_file).text(path))


def header_fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return [(name.strip().lower(), value.strip()) for name, value in pairs]


def parse_record(headers: list[tuple[str, str]], block: bytes, with_payload: bool) -> dict:
    one = dict(headers)
    kind = one.get("warc-type", "")
    record = {"record_id": one.get("warc-record-id"), "record_type": kind, "refers_to": one.get("warc-refers-to"),
              "concurrent_to": [v for n, v in headers if n == "warc-concurrent-to"],
              "target_uri": one.get("warc-target-uri"), "fields": [], "payload_bytes": None, "payload_digest": None,
              "payload": None}
    if kind in ("response", "revisit", "request"):
        head, _, payload = block.partition(b"\r\n\r\n")
        record["fields"] = list(dict(header_fields(head)).items())
        if kind == "revisit":
            record["payload_bytes"] = int(dict(record["fields"]).get("content-length", 0))
            record["payload_digest"] = one.get("warc-payload-digest", "").removeprefix("sha1:")
        else:
            record["payload_bytes"] = len(payload)
            record["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            record["payload"] = payload if with_payload else None
    elif kind == "metadata":
        record["fields"] = list(dict(header_fields(block)).items())
    return record


def records_of(archive: bytes, with_payload: bool) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped in one or many members, read as a stream."""
    raw = io.BytesIO(archive)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if archive[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = b""
        while (line := stream.readline()).strip():
            head += line
        headers = header_fields(head)
        yield parse_record(headers, stream.read(int(dict(headers).get("content-length", 0))), with_payload)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files below ``path``; each file is read by one task.

    ``payload_bytes`` and ``payload_digest`` are counted from the stored payload, and for a revisit
    taken from its headers.
    """
    schema = spark.createDataFrame([], RECORD_FIELDS).schema
    arrow = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
                       ("refers_to", pa.string()), ("target_uri", pa.string()),
                       ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in records_of(archive.as_py(), with_payload):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested.

    Columns: ``capture_id, capture`` (the record), ``request`` (a record or NULL) and ``metadata`` (an
    array of the records' fields). Either side of a pair may name the other, and metadata may name
    the request instead of the response. A record stored twice under one identifier counts once;
    records that belong to no response are left out.
    """
    records = stored(records, "warc-records")
    main = F.col("record_type").isin("response", "revisit")
    captures = records.filter(main).dropDuplicates(["record_id"])
    parts = records.filter(F.col("record_type").isin("request", "metadata")).dropDuplicates(["record_id"])
    named = (parts.select("record_id", F.explode("concurrent_to").alias("other"))
             .union(captures.select(F.explode("concurrent_to"), "record_id")))
    direct = named.join(captures.select(F.col("record_id").alias("capture_id")), F.col("other") == F.col("capture_id"))
    direct = direct.select("record_id", "capture_id").distinct()
    through_request = (named.join(direct.withColumnRenamed("record_id", "request_id"), F.col("other") == F.col("request_id"))
                       .select("record_id", "capture_id"))
    links = direct.union(through_request).distinct()
    whole = F.struct(*records.columns)
    nested = (parts.join(links, "record_id").groupBy("capture_id").agg(
        F.min_by(F.when(F.col("record_type") == "request", whole), F.when(F.col("record_type") == "request", F.col("record_id"))).alias("request"),
        F.collect_list(F.when(F.col("record_type") == "metadata", F.col("fields"))).alias("metadata")))
    return (captures.select(F.col("record_id").alias("capture_id"), F.struct(*records.columns).alias("capture"))
            .join(nested, "capture_id", "left"))
