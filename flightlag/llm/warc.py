"""Derive metadata and text records from web archive (WARC, ISO 28500) responses.

A DataFrame of records has a binary ``record`` column holding each record's headers and content
block. See `warc_files` for reading and writing them.
"""

import base64
import hashlib
import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from flightlag.llm.corpus import map_chunks
from flightlag.llm.web_pages import (
    Headers,
    Page,
    headers_to_dict,
    parse_content_length,
    decode_payload,
    decompress_payload,
    split_message,
    decode_chunked_body,
)

MAX_DECOMPRESSED_BYTES = 1 << 28

_TEXT_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "date",
    "block_digest",
)
_DERIVED_RECORD_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in (*_TEXT_FIELDS, "source_payload_digest", "problem")
    ]
    + [("record", pa.binary())]
)
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return a Base32 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def serialise_record(headers: Headers, block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and adding ``Content-Length``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}" for name, value in headers if value
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block


def derive_records(
    records: DataFrame, max_inflated_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` for HTML or plain text.

    Both reference the response by ID and keep its target URI and date. The metadata record holds
    JSON with all WARC and HTTP headers in order, the digests, and the page's title and links; the
    conversion record holds the page's text. Record IDs are derived from the response, so reruns
    are byte-identical and duplicate responses produce duplicate records.

    Other record types produce no rows. A null or unparseable record produces one row with only a
    ``problem``. Derived rows with a null ``problem`` have the page's full text. Otherwise it
    reports a digest mismatch, a truncated or undecodable payload, charset errors or unclosed
    markup. A payload that decompresses beyond `max_inflated_bytes`, such as a decompression bomb,
    counts as undecodable. Other columns are dropped, and no shuffle is needed.
    """

    def derive_chunk(chunk):
        derived = (
            _derive_from_record(record, max_inflated_bytes)
            for record in chunk["text"].to_pylist()
        )
        return pa.RecordBatch.from_pylist(
            [row for rows in derived for row in rows], _DERIVED_RECORD_SCHEMA
        )

    content = coalesce(col("record").cast("binary"), lit(b"")).alias("text")
    return map_chunks(
        records.select(content), derive_chunk, from_arrow_schema(_DERIVED_RECORD_SCHEMA)
    )


def _derive_from_record(record: bytes, max_inflated_bytes: int) -> list[dict]:
    version, headers, rest = split_message(record)
    warc_fields = headers_to_dict(headers)
    length = parse_content_length(warc_fields)
    if not version.startswith("WARC/") or length is None or length > len(rest):
        return [
            {
                "refers_to": warc_fields.get("warc-record-id"),
                "problem": "not a whole WARC record",
            }
        ]
    if warc_fields.get("warc-type") != "response":
        return []
    block = rest[:length]
    is_http = block.startswith(b"HTTP/")
    status_line, http_headers, body = (
        split_message(block) if is_http else (None, [], block)
    )
    fields = (
        headers_to_dict(http_headers)
        if is_http
        else {"content-type": warc_fields.get("content-type", "")}
    )

    payload, page, problems = body, None, []
    if "warc-truncated" in warc_fields or 0 < len(body) < (
        parse_content_length(fields) or 0
    ):
        problems.append("payload cut short")
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            payload = decode_chunked_body(body)
        page, parse_problems = _parse_page(payload, fields, max_inflated_bytes)
        problems += filter(None, parse_problems)
    except ValueError as error:
        problems.append(f"undecodable payload: {error}")
    # Archivers differ on whether the payload digest is computed before or after chunked decoding.
    payload_digest = warc_fields.get("warc-payload-digest")
    block_digest = warc_fields.get("warc-block-digest")
    if not _matches_digest(block_digest, block) or not _matches_digest(
        payload_digest, payload, body
    ):
        problems.append("digest mismatch")
    payload_digest = payload_digest or digest(payload)
    problem = "; ".join(problems) or None

    metadata = {
        "warc_headers": headers,
        "block_digest": block_digest or digest(block),
        "payload_digest": payload_digest,
        "payload_length": len(payload),
        "http": (
            {"status_line": status_line, "headers": http_headers} if is_http else None
        ),
        "page": page and {"title": page.title, "links": page.links},
        "problem": problem,
    }
    blocks = [
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False))
    ]
    if page:
        blocks.append(("conversion", "text/plain; charset=utf-8", page.text))
    source_key = f"{warc_fields.get('warc-record-id')} {metadata['block_digest']}"
    common_fields = {"source_payload_digest": payload_digest, "problem": problem}
    return [
        _build_derived_record(warc_fields, source_key, *derived) | common_fields
        for derived in blocks
    ]


def _parse_page(
    payload: bytes, fields: dict[str, str], max_bytes: int
) -> tuple[Page | None, list]:
    """Return the parsed page, if any, and the problems that may have caused text loss."""
    content_type = fields.get("content-type", "")
    media_type = content_type.split(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, []
    text, decode_problem = decode_payload(
        decompress_payload(payload, fields, max_bytes), content_type
    )
    page = Page.of(text) if media_type in _HTML_TYPES else Page(None, text, [])
    return page, [decode_problem, page.unclosed and f"unclosed {page.unclosed}"]


def _matches_digest(declared: str | None, *contents: bytes) -> bool:
    """Check if any of `contents` matches the Base32 or hex digest. Unknown algorithms pass."""
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    for content in contents:
        actual = hashlib.new(algorithm, content).digest()
        actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
        if value.rstrip("=") in (actual.hex(), actual_base32):
            return True
    return False


def _build_derived_record(
    source_fields: dict[str, str],
    source_key: str,
    warc_type: str,
    media_type: str,
    text: str,
) -> dict:
    block = text.encode(errors="replace")
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>",
        "WARC-Refers-To": source_fields.get("warc-record-id"),
        "WARC-Target-URI": source_fields.get("warc-target-uri"),
        "WARC-Date": source_fields.get("warc-date"),
        "WARC-Block-Digest": digest(block),
    }
    record = serialise_record([*headers.items(), ("Content-Type", media_type)], block)
    return dict(zip(_TEXT_FIELDS, headers.values()), record=record)
