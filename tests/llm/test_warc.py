"""WARC tests. All records are synthetic, and some are intentionally malformed."""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns, generate_text
from vaultloom.llm import warc_format
from vaultloom.llm.warc import (
    build_derivatives,
    build_record_derivatives,
    read_warc,
    write_warc,
)
from vaultloom.llm.warc_format import parse_record, split_records

PAGE_HTML = "<title>Café</title><script>no</script><p>One &amp; <a href='/two?a=1&amp;b'>twö</a><p>WARC/1.1"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block, warc_type="response", number=1, fields=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2025-01-06T02:00:00Z\r\n"
        f"WARC-Target-URI: http://site.example/{number}\r\n{fields}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def response(body, fields="Content-Type: text/html\r\n"):
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n".encode() + body


def test_derivatives_are_linked_and_preserve_response_data():
    block = response(
        PAGE_HTML.encode(),
        "Set-Cookie: a\r\nSet-Cookie: b\r\nX-Folded: one\r\n two\r\n",
    )
    source = record(
        block,
        fields=f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(PAGE_HTML.encode())}\r\n",
    )
    rows = build_record_derivatives(source)
    metadata, conversion = (parse_record(row["record"]) for row in rows)
    metadata_json = json.loads(metadata.body)
    assert conversion.body.decode() == "One & twö\nWARC/1.1"
    for row, derivative, warc_type in zip(
        rows, (metadata, conversion), ("metadata", "conversion")
    ):
        assert (derivative.get("WARC-Type"), derivative.get("WARC-Refers-To")) == (
            warc_type,
            "<urn:test:1>",
        )
        assert (
            derivative.get("WARC-Date"),
            derivative.get("WARC-Target-URI"),
        ) == ("2025-01-06T02:00:00Z", "http://site.example/1")
        assert (
            derivative.get("WARC-Block-Digest")
            == row["block_digest"]
            == sha1(derivative.body)
            and row["source_is_intact"]
        )
    assert (
        metadata.get("WARC-Concurrent-To")
        == metadata_json["conversion_id"]
        == conversion.get("WARC-Record-ID")
    )
    assert metadata_json["http_fields"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
        ["X-Folded", "one two"],
    ]
    assert metadata_json["warc_fields"] == [
        list(field) for field in parse_record(source).fields
    ]
    assert (metadata_json["block_digest"], metadata_json["payload_digest"]) == (
        sha1(block),
        sha1(PAGE_HTML.encode()),
    )
    assert (metadata_json["title"], metadata_json["links"]) == ("Café", ["/two?a=1&b"])


def test_decodes_chunked_encoding_compression_and_charset():
    compressed = gzip.compress("<meta charset=latin-1>déjà vu".encode("latin-1"))
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:11], compressed[11:], b"")
    )
    _, conversion = build_record_derivatives(
        record(
            response(
                chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
            )
        )
    )
    assert parse_record(conversion["record"]).body.decode() == "déjà vu"
    assert (conversion["source_payload_digest"], conversion["source_is_intact"]) == (
        sha1(compressed),
        None,
    )


@pytest.mark.parametrize("codings", ["br", "zstd", "gzip, br"])
def test_decompresses_body_unless_corrupt_or_too_large(codings, monkeypatch):
    def derive_from_body(body):
        return build_record_derivatives(
            record(response(body, f"Content-Encoding: {codings}\r\n"))
        )

    compressed = text = generate_text(0, 50_000).encode()
    for coding in codings.split(", "):
        compressed = pa.compress(
            compressed, coding.replace("br", "brotli"), asbytes=True
        )
    assert parse_record(derive_from_body(compressed)[1]["record"]).body == text
    failures = [
        *derive_from_body(compressed[:-50]),
        *derive_from_body(b"not packed at all"),
    ]
    monkeypatch.setattr(warc_format, "MAX_UNPACKED_BYTES", 1000)
    assert [
        "cannot be unpacked" in row["problem"]
        for row in failures + derive_from_body(compressed)
    ] == [True] * 3


def test_mismatched_digest_is_preserved_and_flagged():
    metadata, _ = build_record_derivatives(
        record(response(b"text"), fields="WARC-Payload-Digest: sha1:WRONG\r\n")
    )
    assert (metadata["source_payload_digest"], metadata["source_is_intact"]) == (
        "sha1:WRONG",
        False,
    )


def test_handles_edge_case_and_malformed_records(spark):
    sources = [
        *[record(response(generate_text(0, 200_000).encode()))] * 2,
        record(response(b""), number=2),
        record(response(b"\x89PNG", "Content-Type: image/png\r\n"), number=3),
        record(response(b"not packed", "Content-Encoding: gzip\r\n"), number=4),
        record(b"not a response", number=5),
        record(b"GET / HTTP/1.1\r\n\r\n", "request", 6),
        record(response(b"cut short"), number=7)[:-9],
        None,
        b"",
    ]
    records_df = spark.createDataFrame(
        [(source,) for source in sources], "record binary"
    )
    actual = build_derivatives(
        with_conflicting_columns(records_df, "problem")
    ).collect()
    assert Counter(
        (row.refers_to and int(row.refers_to[-2]), row.warc_type, bool(row.problem))
        for row in actual
    ) == {
        (1, "metadata", False): 2,
        (1, "conversion", False): 2,
        (2, "metadata", False): 1,
        (2, "conversion", False): 1,
        (3, "metadata", False): 1,
        (4, "metadata", True): 1,
        (5, "metadata", True): 1,
        (None, None, True): 3,
    }
    assert len({row.record for row in actual if row.refers_to == "<urn:test:1>"}) == 2
    assert build_derivatives(records_df.limit(0)).collect() == []


def test_split_records_isolates_corrupt_data():
    first = record(b"WARC/1.0\r\n\r\ninside")
    second = record(b"", number=2)
    assert list(split_records(first + b"rubbish\n" + second + first[:-9])) == [
        first,
        b"rubbish\n",
        second,
        first[:-9],
    ]
    assert list(split_records(gzip.compress(first) + gzip.compress(second))) == [
        first,
        second,
    ]
    intact, *corrupt = split_records(gzip.compress(first) + gzip.compress(second)[:30])
    assert intact == first and [
        build_record_derivatives(fragment)[0].keys() for fragment in corrupt
    ] == [{"problem"}]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip(spark, tmp_path, compression):
    sources = [record(response(bytes(range(256)) * n), number=n) for n in range(20)]
    write_warc(
        spark.createDataFrame(
            [(source,) for source in (*sources, None)], "record binary"
        ),
        str(tmp_path / "out"),
        compression,
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(sources)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    sources = [
        record(b"first"),
        record(b"x" * (17 << 20), number=2),
        record(b"", number=3),
    ]
    write_warc(
        spark.createDataFrame(pa.table({"record": sources})).coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == sources
