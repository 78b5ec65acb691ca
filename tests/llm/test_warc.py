"""Derivatives of web archives. All records, the broken ones included, are made up for the tests."""

import base64
import gzip
import hashlib
import json
import time
import zlib
from email.parser import BytesHeaderParser

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df
from windrow.llm.warc.derivatives import build_derivatives
from windrow.llm.warc.files import read_archives, write_archives
from windrow.llm.warc.pages import parse_html

PAGE_HTML = """<!DOCTYPE html><title>Caf&eacute;</title><style>p {}</style><script>t = "</p>"</script>
<h1>Menu</h1><!-- <p>hidden --><p title="a > b">Cr<b>ê</b>pe  &amp;
tea<br>1 < 2 <A HREF='/next?a=1&amp;b=2'>more</A><img src=logo.png>"""
PAGE_TEXT = "Menu\nCrêpe & tea\n1 < 2 more"


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    block: bytes, name: object = 1, kind: str = "response", more: str = ""
) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI: http://site.example/é\r\n"
        f"WARC-Block-Digest: {sha1_digest(block)}\r\n{more}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_response_record(
    body: bytes, headers: str = "Content-Type: text/html", **overrides
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    return record(
        block, **{"more": f"WARC-Payload-Digest: {sha1_digest(body)}\r\n"} | overrides
    )


def parse_and_verify_record(raw: bytes) -> tuple[dict, bytes]:
    """Return a record's fields and block using an independent parser, verifying length and digest."""
    header, _, rest = bytes(raw).partition(b"\r\n\r\n")
    version, _, header_lines = header.partition(b"\r\n")
    fields = dict(BytesHeaderParser().parsebytes(header_lines))
    block = rest.removesuffix(b"\r\n\r\n")
    assert version == b"WARC/1.1"
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1_digest(block),
    )
    return fields, block


def build_test_derivatives(spark, records):
    records_df = make_df(spark, enumerate(records), "number INT, record BINARY")
    return build_derivatives(records_df, keep=["number", "problem"])


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_response_record(
        PAGE_HTML.encode(), "Content-Type: text/html\r\nVia: a\r\nVia: b,\r\n c"
    )
    (conversion_fields, text), (metadata_fields, metadata) = (
        parse_and_verify_record(raw)
        for _, raw in collect_sorted_rows(
            build_test_derivatives(spark, [source]), "warc_type", "record"
        )
    )
    for fields in (conversion_fields, metadata_fields):
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Date"] == "2020-01-02T03:04:05Z"
        assert fields["WARC-Source-Payload-Digest"] == sha1_digest(PAGE_HTML.encode())
    assert metadata_fields["WARC-Concurrent-To"] == conversion_fields["WARC-Record-ID"]
    assert metadata_fields["WARC-Record-ID"] != conversion_fields["WARC-Record-ID"]
    assert text.decode() == PAGE_TEXT

    metadata = json.loads(metadata)
    source_lines = source.partition(b"\r\n\r\n")[0].decode().splitlines()[1:]
    assert [": ".join(field) for field in metadata.pop("warc_headers")] == source_lines
    assert metadata == {
        "block_digest_holds": True,
        "http_status": 200,
        "http_headers": [["Content-Type", "text/html"], ["Via", "a"], ["Via", "b, c"]],
        "payload_bytes": len(PAGE_HTML.encode()),
        "payload_digest_holds": True,
        "title": "Café",
        "links": [
            {"path": "A@/href", "url": "/next?a=1&b=2"},
            {"path": "IMG@/src", "url": "logo.png"},
        ],
    }


def test_decodes_chunked_encoding_compression_and_charsets(spark):
    page = "<p>café".encode()
    gzipped = gzip.compress(page)
    chunked = b"3;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    sources = [
        make_response_record(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_response_record(page, "Transfer-Encoding: chunked"),
        make_response_record(
            zlib.compress(page, wbits=-15), "Content-Encoding: deflate"
        ),
        make_response_record(
            b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_response_record(
            b'<meta charset="windows-1252">caf\xe9',
            "Content-Type: text/html; charset=hex",
        ),
        make_response_record(
            "café".encode("utf-16"), "Content-Type: text/plain; charset=utf-8"
        ),
    ]
    conversions_df = build_test_derivatives(spark, sources).filter(
        "warc_type = 'conversion'"
    )
    assert [
        parse_and_verify_record(raw)[1].decode()
        for (raw,) in collect_sorted_rows(conversions_df, "record")
    ] == ["café"] * 6


def test_handles_edge_case_and_malformed_records(spark):
    both_derivatives = [("conversion", False), ("metadata", False)]
    parse_failure = [(None, True)]
    cases = [
        (make_response_record(b""), both_derivatives),
        (make_response_record(b""), both_derivatives),
        (make_response_record(b"<p>long text" * 300_000), both_derivatives),
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png"),
            [("metadata", False)],
        ),
        (
            make_response_record(b"not gzip", "Content-Encoding: gzip"),
            [("metadata", True)],
        ),
        (record(b"a name server's answer"), [("metadata", True)]),
        (record(b"GET / HTTP/1.1", kind="request"), []),
        (None, parse_failure),
        (b"", parse_failure),
        (b"junk", parse_failure),
        (make_response_record(b"cut short")[:-9], parse_failure),
        (make_response_record(b"").replace(b"WARC-Record-ID", b"X"), parse_failure),
    ]
    derivatives_df = build_test_derivatives(spark, [raw for raw, _ in cases])
    actual = collect_sorted_rows(
        derivatives_df.selectExpr("number", "warc_type", "problem IS NOT NULL")
    )
    assert actual == [
        (i, *row) for i, (_, expected_rows) in enumerate(cases) for row in expected_rows
    ]
    assert build_test_derivatives(spark, []).isEmpty()


def test_mismatched_digest_is_preserved_and_reported(spark):
    source = make_response_record(
        b"page", more=f"WARC-Payload-Digest: {sha1_digest(b'other')}\r\n"
    )
    (row,) = (
        build_test_derivatives(spark, [source])
        .filter("warc_type = 'metadata'")
        .collect()
    )
    assert row.source_payload_digest == sha1_digest(b"other")
    assert (
        json.loads(parse_and_verify_record(row.record)[1])["payload_digest_holds"]
        is False
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<", "<a b= ", "&#"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert parse_html("<p>kept</p>" + opening * 200_000).text.startswith("kept")
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize("compress", [False, True])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compress):
    records = [
        make_response_record(bytes(range(256)), name=1),
        make_response_record(make_response_record(b"nested"), name=2),
    ]
    with_null_df = make_df(spark, zip([*records, None]), "record BINARY")
    write_archives(with_null_df, f"{tmp_path}/out", compress)
    actual = collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/out"), "record", "problem"
    )
    assert actual == [(raw, None) for raw in records]


def test_truncated_multi_member_gzip_yields_complete_records_and_an_error(
    spark, tmp_path
):
    records = [
        make_response_record(PAGE_HTML.encode(), name=record_id)
        for record_id in range(3)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-40]
    )
    archive_df = read_archives(spark, str(tmp_path))
    actual = collect_sorted_rows(
        archive_df.selectExpr("number", "record", "problem > ''")
    )
    assert actual == [(0, records[0], None), (1, records[1], None), (2, None, True)]
