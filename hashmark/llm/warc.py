"""Derivatives of web archives (WARC, ISO 28500): a metadata and a plain-text record for each response.

Both reference the source response by record id and keep its target URI and date. The metadata record holds all
WARC and HTTP headers, the declared and computed digests, the page title and links, and the text record's id.
Ids are derived deterministically from the response, so reruns and task retries write identical bytes. No shuffle
is required.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, explode

from hashmark.llm.arrays import list_array, map_texts, sizes_to_offsets
from hashmark.llm.frames import temp_column_name, with_struct_fields
from hashmark.llm.html_text import Page, parse_page
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_INFLATED_BYTES = 64 * 2**20

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = b"WARC/1."
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,8})[^\r\n]*\r\n")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, ordered header fields, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode("utf-8", "replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
            if name
        ]
        return cls(first_line.strip(), fields, body[0] if body else b"")

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


class Derivative(NamedTuple):
    """A derived record and its main fields. The serialized record is ``header`` followed by ``content``."""

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    header: str | None = None
    content: str | None = None
    problem: str | None = None


def build_derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Expand each raw WARC response into ``metadata`` and ``conversion`` rows with the :class:`Derivative` schema.

    Only HTML and plain text are converted, without truncation; an empty page yields empty text. A truncated
    response, digest mismatch or decoding failure is reported in ``problem``, and an undecodable response yields
    only a metadata row. Other record types are skipped. A null or malformed record yields one row with only
    ``problem`` set.

    Duplicate records yield duplicate rows with the same ids, repeated header fields use their first value, and
    empty input gives empty output. Existing columns with the output names are replaced; others pass through.
    """
    derived_col = temp_column_name()
    schema = ", ".join(f"{name} string" for name in Derivative._fields)
    df = records.withColumn(
        derived_col,
        map_texts(_derive_records_batch, record, f"array<struct<{schema}>>"),
    ).drop(record)
    return with_struct_fields(df, explode(derived_col), Derivative._fields).drop(
        derived_col
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a raw ``record`` column, without loading whole files into memory.

    A record whose block contains nested WARC records is reassembled using its declared length. If a Spark input
    split of an uncompressed file separates its fragments, the record is treated as truncated.
    """
    fragments = spark.read.text(path, lineSep=(_BLANK_LINE + _MAGIC).decode())
    split_id_sql = "hash(_metadata.file_path, _metadata.file_block_start) AS split"
    return fragments.selectExpr("binary(value) AS piece", split_id_sql).mapInArrow(
        _reassemble_records, "record binary"
    )


def write_records(derivatives: DataFrame, path: str) -> None:
    """Write derivatives as gzipped WARC files partitioned by ``record_type``. ``path`` must not already exist."""
    records = derivatives.where("header IS NOT NULL").select(
        "record_type", concat("header", "content")
    )
    records.write.partitionBy("record_type").text(
        path, compression="gzip", lineSep=_BLANK_LINE.decode()
    )


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def format_header(fields: Mapping[str, str | int | None]) -> str:
    """Serialize a WARC header, omitting null fields and escaping CR and LF to prevent header injection."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
            "",
            "",
        ]
    )


def derive_records(data: bytes | None) -> list[Derivative]:
    """Return the :func:`build_derivatives` rows for a single record."""
    record = Message.parse(data or b"")
    headers = record.by_name()
    length = _parse_content_length(record)
    if length is None or not headers.get("warc-record-id"):
        return [Derivative(problem="not a WARC record")]
    if headers.get("warc-type", "").lower() != "response":
        return []

    block = record.body[:length]
    is_http = block.startswith(b"HTTP/")
    non_http_response = Message(
        "", [("Content-Type", headers.get("content-type", ""))], block
    )
    response = Message.parse(block) if is_http else non_http_response
    computed_digests = {
        "warc-block-digest": digest(block),
        "warc-payload-digest": digest(response.body),
    }
    problem = "cut short" if len(block) < length else None
    for (name, computed_digest), content in zip(
        computed_digests.items(), (block, response.body)
    ):
        if headers.get(
            name, computed_digest
        ) != computed_digest and _is_digest_mismatch(headers[name], content):
            problem = problem or "digest mismatch"
    try:
        page = _extract_page(response)
    except (ValueError, zlib.error) as error:
        page, problem = None, problem or f"undecodable payload: {error}"

    make_record = partial(_make_derivative, computed_digests | headers, problem)
    conversions = (
        [make_record("conversion", "text/plain; charset=utf-8", page.text)]
        if page
        else []
    )
    status = _STATUS_LINE.match(response.first_line)
    metadata = {
        "warc_version": record.first_line,
        "warc_headers": record.fields,
        "http_status": int(status[1]) if status else None,
        "http_headers": response.fields if is_http else [],
        "block_digest": computed_digests["warc-block-digest"],
        "payload_digest": computed_digests["warc-payload-digest"],
        "payload_length": len(response.body),
        "title": page.title if page else None,
        "links": page.links if page else [],
        "conversion_id": conversions[0].record_id if page else None,
        "problem": problem,
    }
    return [
        make_record("metadata", "application/json", json.dumps(metadata)),
        *conversions,
    ]


def _make_derivative(
    source: Mapping[str, str],
    problem: str | None,
    kind: str,
    media_type: str,
    content: str,
) -> Derivative:
    encoded = content.encode("utf-8", "replace")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(f"{kind} of {source['warc-record-id']}"),
        "WARC-Refers-To": source["warc-record-id"],
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Source-Payload-Digest": source["warc-payload-digest"],
        "WARC-Block-Digest": digest(encoded),
    }
    extra_fields = {
        "WARC-Date": source.get("warc-date"),
        "Content-Type": media_type,
        "Content-Length": len(encoded),
    }
    return Derivative(
        *fields.values(),
        format_header(fields | extra_fields),
        encoded.decode(),
        problem,
    )


def _derive_records_batch(records: pa.Array) -> pa.Array:
    derived = [
        derive_records(data) for data in records.cast(pa.large_binary()).to_pylist()
    ]
    struct_type = pa.struct(dict.fromkeys(Derivative._fields, pa.string()))
    return list_array(
        pa.array([row for rows in derived for row in rows], struct_type),
        sizes_to_offsets(list(map(len, derived))),
    )


def _parse_content_length(record: Message) -> int | None:
    length = record.by_name().get("content-length", "")
    return (
        int(length)
        if record.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", length)
        else None
    )


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``content``. Unknown algorithms return False."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _extract_page(response: Message) -> Page | None:
    headers = response.by_name()
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    payload = (
        _decode_chunked_body(response.body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.body
    )
    payload = _decompress_payload(payload, headers.get("content-encoding", "").lower())
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    return parse_page(text) if media_type in _HTML_TYPES else Page(None, [], text)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers store the decoded body but keep the header, so a body without chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            break
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if offset else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    inflated = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
        payload, MAX_INFLATED_BYTES + 1
    )
    if len(inflated) > MAX_INFLATED_BYTES:
        raise ValueError(f"inflates to more than {MAX_INFLATED_BYTES} bytes")
    return inflated


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore each fragment's WARC magic bytes and merge fragments that fall within one record's declared length."""
    fragments = []
    remaining_bytes = 0
    current_split_id = None
    for batch in batches:
        records = []
        for fragment, split_id in zip(
            batch["piece"].to_pylist(), batch["split"].to_pylist()
        ):
            fragment = fragment if fragment.startswith(_MAGIC) else _MAGIC + fragment
            if remaining_bytes > 0 and split_id == current_split_id:
                fragments.append(fragment)
                remaining_bytes -= len(_BLANK_LINE) + len(fragment)
                continue
            records += [_BLANK_LINE.join(fragments)] if fragments else []
            blank_line = _HEADER_END.search(fragment)
            block_start = (
                blank_line.end() if blank_line else len(fragment) + len(_BLANK_LINE)
            )
            length = _parse_content_length(Message.parse(fragment[:block_start]))
            fragments = [fragment]
            remaining_bytes = block_start + length - len(fragment) if length else 0
            current_split_id = split_id
        yield pa.record_batch({"record": pa.array(records, pa.binary())})
    if fragments:
        yield pa.record_batch({"record": [_BLANK_LINE.join(fragments)]})
