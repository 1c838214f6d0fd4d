"""All HTML pages and WARC records in these tests are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import warc
from hashmark.llm.html_text import parse_page
from hashmark.llm.warc import (
    Message,
    build_derivatives,
    derive_records,
    read_records,
    write_records,
)
from tests.llm.corpus import get_executed_plan, generate_text

SAMPLE_HTML = (
    '<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script><!-- <p>no</p> -->'
    "<P>Caf&eacute; <b>o</b>pen,\n  1 < 2<br><a class=x HREF='/a?b=1&amp;c' title=\"x > y\">more</a><a href=/d></a>"
)
EXPECTED_TEXT = "A & B\nCafé open, 1 < 2\nmore"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    extra: str = "",
    name: str = "1",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    header = (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.test/\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def test_parse_page_extracts_title_links_and_text():
    assert parse_page(SAMPLE_HTML) == ("A & B", ["/a?b=1&c", "/d"], EXPECTED_TEXT)


@pytest.mark.parametrize(
    "unit", ["<a ", "<script>", "<!--", "<p '", " ", '"', "<title", "&#9", " href="]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_page("<a " + unit * 100_000)
    assert time.process_time() - start_time < 2


def test_derivatives_are_linked_and_preserve_headers_and_digests():
    declared_digest = f"sha256:{hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()}"
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n  folded"
    )
    metadata, conversion = derive_records(
        response(
            SAMPLE_HTML.encode(),
            http_headers,
            f"WARC-Payload-Digest: {declared_digest}\r\n",
        )
    )
    assert (metadata.record_type, conversion.record_type, conversion.content) == (
        "metadata",
        "conversion",
        EXPECTED_TEXT,
    )
    for derived in (metadata, conversion):
        record = Message.parse((derived.header + derived.content).encode())
        headers = record.by_name()
        assert headers["warc-refers-to"] == derived.refers_to == "<urn:test:1>"
        assert (
            headers["warc-record-id"] == derived.record_id
            and headers["warc-date"] == "2025-01-02T03:04:05Z"
        )
        assert (headers["warc-block-digest"], int(headers["content-length"])) == (
            sha1(record.body),
            len(record.body),
        )
        assert (derived.target_uri, derived.source_digest, derived.problem) == (
            "http://a.test/",
            declared_digest,
            None,
        )
    fields = json.loads(metadata.content)
    assert fields["conversion_id"] == conversion.record_id != metadata.record_id
    assert fields["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; folded"],
    ]
    assert ["WARC-Payload-Digest", declared_digest] in fields["warc_headers"]
    assert (fields["http_status"], fields["title"], fields["payload_digest"]) == (
        200,
        "A & B",
        sha1(SAMPLE_HTML.encode()),
    )


def test_decodes_chunked_compressed_and_legacy_charset_payloads():
    compressed = gzip.compress("<p>Grüße</p>".encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_headers = "content-type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    assert derive_records(response(chunked, http_headers))[1].content == "Grüße"
    assert derive_records(response(b"<meta charset=cp1252>\x80"))[1].content == "€"
    assert (
        derive_records(
            response(b"<b>\xff", "Content-Type: text/plain; charset=unheard-of")
        )[1].content
        == "<b>�"
    )


def test_reports_errors_and_preserves_metadata(monkeypatch):
    def get_types_and_errors(record: bytes | None) -> list[tuple]:
        return [
            (row.record_type, row.problem and row.problem.split(":")[0])
            for row in derive_records(record)
        ]

    monkeypatch.setattr(warc, "MAX_INFLATED_BYTES", 1000)
    assert get_types_and_errors(response(b"PNG", "Content-Type: image/png")) == [
        ("metadata", None)
    ]
    assert get_types_and_errors(response(b"abc")[:-1]) == [
        ("metadata", "cut short"),
        ("conversion", "cut short"),
    ]
    assert get_types_and_errors(
        response(b"a", extra=f"WARC-Payload-Digest: {sha1(b'b')}\r\n")
    )[0] == ("metadata", "digest mismatch")
    for payload in (b"not packed", gzip.compress(bytes(2000))):
        assert get_types_and_errors(response(payload, "Content-Encoding: gzip")) == [
            ("metadata", "undecodable payload")
        ]
    assert get_types_and_errors(response(b"").replace(b"response", b"request")) == []
    assert (
        get_types_and_errors(None)
        == get_types_and_errors(b"")
        == get_types_and_errors(b"junk")
        == [(None, "not a WARC record")]
    )


@settings(deadline=None)
@given(st.integers(0, 300), st.integers(0, 9), st.binary(max_size=9))
def test_corrupt_records_do_not_raise(offset, num_deleted, inserted_bytes):
    record = response(SAMPLE_HTML.encode())
    assert (
        len(
            derive_records(
                record[:offset] + inserted_bytes + record[offset + num_deleted :]
            )
        )
        <= 2
    )


def test_handles_edge_case_and_duplicate_records_with_conflicting_columns(spark):
    long_text = generate_text(1, 150_000)
    raw_records = [
        response(b""),
        response(b""),
        None,
        response(f"<p>{long_text}".encode(), name="2"),
    ]
    records_df = spark.createDataFrame(
        [(*row, 7) for row in enumerate(raw_records)],
        "number int, record binary, content int",
    )
    derived_df = build_derivatives(records_df)
    assert sorted(derived_df.columns) == sorted(["number", *warc.Derivative._fields])
    rows = (
        derived_df.where("NOT record_type <=> 'metadata'").orderBy("number").collect()
    )
    assert [(row.number, row.content) for row in rows] == [
        (0, ""),
        (1, ""),
        (2, None),
        (3, long_text),
    ]
    assert rows[0].header == rows[1].header and "Exchange" not in get_executed_plan(
        derived_df
    )
    assert build_derivatives(records_df.limit(0)).collect() == []


def test_reads_and_writes_warc_files_end_to_end(spark, tmp_path):
    nested = response(
        b"\r\n\r\n".join([response(b"inner")] * 2),
        "Content-Type: text/plain",
        name="nested",
    )
    records = [response(SAMPLE_HTML.encode(), name=str(i)) for i in range(3)] + [nested]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records[1:])
    )
    (tmp_path / "crawl/b.warc").write_bytes(records[0] + b"\r\n\r\n")
    write_records(
        build_derivatives(read_records(spark, f"{tmp_path}/crawl")), f"{tmp_path}/out"
    )
    for index, record_type in enumerate(["metadata", "conversion"]):
        expected = [
            (row.header + row.content).encode()
            for row in (derive_records(record)[index] for record in records)
        ]
        written_rows = read_records(
            spark, f"{tmp_path}/out/record_type={record_type}"
        ).collect()
        assert sorted(
            bytes(row.record).removesuffix(b"\r\n\r\n") for row in written_rows
        ) == sorted(expected)
