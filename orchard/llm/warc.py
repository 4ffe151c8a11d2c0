"""Web archives (WARC 1.1): writing captures, reading records back, and joining them into transactions.

A crawler stores one capture as several records: the request it sent, the response it got (or a
revisit record when the same payload is already archived), and metadata about the capture. They name
each other by ``WARC-Concurrent-To``; ``assemble_captures`` joins them into one nested row.

Archives are written by Spark's text writer and read by its binary reader, so any store that Spark
reaches will do, and a lost executor's files are written again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.tables import saved
from orchard.operators.relational import salted_join
from orchard.session import output_dir

#: Equal payloads from this many bytes on are stored once; revisit records name the stored one.
REVISIT_BYTES = 1000
#: Bounds the size of a file, which one task parses.
RECORDS_PER_FILE = 6000

_CRLF = "\r\n"
_FIELDS = [("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
           ("target_uri", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
_SCHEMA = pa.schema(_FIELDS)
_DDL = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
        "payload_digest string, payload_bytes bigint, payload binary")


def mark_revisits(captures: DataFrame, order: str, payload: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(order, digest, n_bytes, stored_as) for each row: the largest ``order`` among equal large payloads, null for that row itself.

    Small payloads are always stored. Null payloads count as empty.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = captures.select(F.col(order), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).cast("long").alias("n_bytes"))
    shared = (rows.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
              .agg(F.max(order).alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))
    return rows.join(shared, "digest", "left").select(
        order, "digest", "n_bytes", F.when(F.col("last") != F.col(order), F.col("last")).alias("stored_as"))


def _record(kind: Column, record_id: Column, fields: list[tuple[str, Column]], content_type: Column, block: Column) -> Column:
    """Text of one record without the two line ends that close it; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in (("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Type", content_type))]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, length), F.lit(_CRLF * 2), block)


def _urn(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(f"{kind}:"), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write_captures(captures: DataFrame, path: str, key: str, url: str, payload: str, fetched_at: Column) -> None:
    """Write a request, a response or revisit, and a metadata record for every row; ``key`` must be unique and not null."""
    marked = mark_revisits(captures, key, payload)
    one_line = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "")
    rows = captures.select(F.col(key), one_line.alias("uri"), F.coalesce(F.col(payload), F.lit("")).alias("body"),
                           F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at")).join(marked, key)
    own, is_revisit = _urn("response", F.col(key)), F.col("stored_as").isNotNull()
    about = [("WARC-Target-URI", F.col("uri")), ("WARC-Date", F.col("at"))]
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes").cast("string"), F.lit(_CRLF * 2))
    response = _record(
        F.when(is_revisit, "revisit").otherwise("response"), own,
        [*about, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         ("WARC-Refers-To", F.when(is_revisit, _urn("response", F.col("stored_as")))),
         ("WARC-Profile", F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))],
        F.lit("application/http;msgtype=response"), F.concat(head, F.when(is_revisit, "").otherwise(F.col("body"))))
    request = _record(F.lit("request"), _urn("request", F.col(key)), [*about, ("WARC-Concurrent-To", own)],
                      F.lit("application/http;msgtype=request"), F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(F.lit("metadata"), _urn("metadata", F.col(key)), [*about, ("WARC-Concurrent-To", own)],
                       F.lit("application/warc-fields"), F.concat(F.lit("capture-key: "), F.col(key).cast("string"), F.lit(_CRLF)))
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.mode("overwrite").option("lineSep", _CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def _sha1_hex(digest: str | None) -> str | None:
    """The lower-case hexadecimal form of a ``sha1:`` digest, which most crawlers write in base32; None for other algorithms."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _header(lines: list[str]) -> dict[str, str]:
    """Fields by lower-case name; the blank behind the colon is optional."""
    parts = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _parse(data: bytes) -> Iterator[dict]:
    """Records of one archive file; ``Content-Length`` bounds each block, so payloads may hold anything."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        split = data.index(b"\r\n\r\n", at)
        fields = _header(data[at:split].decode(errors="replace").split(_CRLF)[1:])
        start, at = split + 4, split + 4 + int(fields["content-length"])
        block, n_bytes, digest = data[start:at], None, _sha1_hex(fields.get("warc-payload-digest"))
        if "msgtype" in fields.get("content-type", "") or block.startswith(b"HTTP/"):
            head, _, block = block.partition(b"\r\n\r\n")
            stated = _header(head.decode(errors="replace").split(_CRLF)[1:]).get("content-length", "")
            n_bytes = int(stated) if stated.isdecimal() else len(block)
        if fields["warc-type"] == "response":
            n_bytes, found = len(block), hashlib.sha1(block).hexdigest()
            if digest not in (None, found):
                raise ValueError(f"record {fields['warc-record-id']}: payload digest is {found}, not {digest}")
            digest = found
        yield {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "concurrent_to": fields.get("warc-concurrent-to"),
               "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "payload_digest": digest, "payload_bytes": n_bytes, "payload": block}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record under ``path``; without ``payloads``, response bodies are checked against their digests but not returned."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in _parse(content.as_py()):
                    if not payloads and row["record_type"] == "response":
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) == 2000 or held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,warc,gz}").load(path).select("content")
    return files.mapInArrow(parse, _DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: capture_id and the structs ``response`` (or revisit), ``request`` and ``metadata``.

    Records belong to one capture when they name each other, directly or through further records, in
    either direction. A part that the archive lacks is null, and of several records of one kind, the one
    with the smallest record_id counts.
    """
    kinds = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    columns = [c for c in records.columns if c != "concurrent_to"]
    keyed = records.select(F.coalesce("concurrent_to", "record_id").alias("capture_id"), F.struct(*columns).alias("r"))
    parts = [F.min_by(F.when(F.col("r.record_type").isin(types), F.col("r")), F.when(F.col("r.record_type").isin(types), F.col("r.record_id"))).alias(part)
             for part, types in kinds.items()]
    named = saved(keyed.groupBy("capture_id").agg(*parts, F.collect_set("r.record_id").alias("members")))
    # a record that others name can itself name another one: then both groups are one capture
    headless = named.where(~F.array_contains("members", F.col("capture_id"))).select(F.col("capture_id").alias("a"))
    links = named.select(F.explode("members").alias("a"), F.col("capture_id").alias("b")).where("a != b").join(headless, "a")
    captures = named.drop("members")
    if links.isEmpty():
        return captures
    grouped = captures.join(connected_components(links), F.col("capture_id") == F.col("node"), "left").groupBy(F.coalesce("root", "capture_id").alias("capture_id"))
    merged = grouped.agg(*[F.min_by(part, f"{part}.record_id").alias(part) for part in kinds])
    return merged.withColumn("capture_id", F.coalesce("response.record_id", "capture_id"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page as WARC records, read the archive back, and list each page's stored payload and what it revisits."""
    path = output_dir(spark, "page_archive", sf_dir)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    write_captures(pages, path, "page_id", "url", "html", F.lit("2023-01-01").cast("timestamp"))
    captures = assemble_captures(read_warc(spark, path, payloads=False))
    key = F.regexp_extract(F.col("metadata.payload").cast("string"), r"capture-key: (-?\d+)", 1).cast("long")
    rows = captures.select("capture_id", key.alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           "response.record_type", F.col("response.refers_to").alias("stored_id"), F.col("response.target_uri").alias("url"))
    stored = rows.where("record_type = 'response'").select(F.col("capture_id").alias("stored_id"), F.col("page_id").alias("refers_to"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    revisits = salted_join(rows.where("stored_id is not null"), stored, ["stored_id"], "left")
    return rows.where("stored_id is null").withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(revisits.select(columns))
