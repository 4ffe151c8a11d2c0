"""Archives as other crawlers write them; the records are made up for the test."""

from __future__ import annotations

import base64
import hashlib

import pytest

from orchard.llm.warc import archive_pages, assemble_captures, read_warc


def record(fields: list[str], block: bytes) -> bytes:
    return "\r\n".join(["WARC/1.0", *fields, f"content-length:{len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(body: bytes, digest: str) -> bytes:
    return record(["warc-type: response", "WARC-RECORD-ID:<urn:a>", "WARC-Target-URI: http://a.example/x?y=1:2", f"WARC-Payload-Digest: {digest}"], b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + body)


def test_base32_digests_optional_fields_and_any_case(spark, tmp_path):
    body = b"<p>\xff any bytes</p>"
    sha1 = hashlib.sha1(body)
    info = record(["WARC-Type: warcinfo", "WARC-Record-ID: <urn:i>"], b"software: some crawler\r\n")
    (tmp_path / "a.warc").write_bytes(info + response(body, "sha1:" + base64.b32encode(sha1.digest()).decode()) + response(body, "SHA1:" + sha1.hexdigest().upper()) + response(body, "md5:abc"))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [r.record_type for r in rows] == ["warcinfo", "response", "response", "response"]
    assert bytes(rows[0].payload) == b"software: some crawler\r\n" and rows[0].payload_digest is None
    assert all((r.record_id, r.target_uri, bytes(r.payload), r.payload_digest, r.payload_bytes) == ("<urn:a>", "http://a.example/x?y=1:2", body, sha1.hexdigest(), len(body)) for r in rows[1:])


def test_a_wrong_digest_stops_the_job(spark, tmp_path):
    (tmp_path / "b.warc").write_bytes(response(b"body", "sha1:" + base64.b32encode(bytes(20)).decode()))
    with pytest.raises(Exception, match="payload digest is"):
        read_warc(spark, str(tmp_path)).collect()


def test_records_that_name_each_other_in_a_chain_are_one_capture(spark):
    records = spark.createDataFrame(
        [("a-response", "response", "a-request"), ("a-request", "request", None), ("a-metadata", "metadata", "a-response"),
         ("b-response", "response", "b-request"), ("b-request", "request", "b-response"),
         ("c-response", "response", None), ("c-metadata", "metadata", "c-response"), ("d-request", "request", "lost")],
        "record_id string, record_type string, concurrent_to string")
    part = lambda r: r and r.record_id
    found = {r.capture_id: (part(r.response), part(r.request), part(r.metadata)) for r in assemble_captures(records).collect()}
    assert found == {"a-response": ("a-response", "a-request", "a-metadata"), "b-response": ("b-response", "b-request", None),
                     "c-response": ("c-response", None, "c-metadata"), "lost": (None, "d-request", None)}


def test_pages_and_their_stored_copies_match_a_direct_count(spark, tmp_path):
    pages = [(i, f"http://s.example/{i}", body) for i, body in enumerate([None, "", "x" * 999, "x" * 999, "é" * 500, "é" * 500, "é" * 500, "y" * 1000])]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for key, _, body in pages:
        data = (body or "").encode()
        last = max(k for k, _, other in pages if (other or "").encode() == data)
        revisit = len(data) >= 1000 and last != key
        expected.append((key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert sorted(tuple(r)[:5] for r in archive_pages(spark, str(tmp_path)).collect()) == expected
