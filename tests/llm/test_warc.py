"""Test derived WARC records. All pages are synthetic, and some are intentionally malformed."""

import gzip
import json
import random
import re
import zlib
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import lit

from flightlag.llm.warc import derive_records, digest, serialise_record
from flightlag.llm.web_pages import Page, headers_to_dict, split_message

PAGE_HTML = (
    '<html><head><title>Tea &amp; cake</title><script>var t="</p>";</script></head>'
    '<body><!-- <p>no --><p title="a>b">Café <b>au</b>\n lait<br>1 < 2</p>'
    '<a data-href=no href="/x?a=1&amp;b=2">more</a>'
)
PAGE_TEXT = "Tea & cake\nCafé au lait\n1 < 2\nmore"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def make_response(record_id, body, *http_headers, kind="response", payload_digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ("WARC-Target-URI", f"http://example.org/{record_id}"),
        ("WARC-Date", "2025-02-03T04:05:06Z"),
        ("WARC-Block-Digest", digest(block, "sha256")),
        ("WARC-Payload-Digest", payload_digest),
    ]
    return serialise_record(headers, block)


def table(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def collect_extraction_results(spark, records, **options):
    """Return (text or None, problem) for each response, ordered by numeric record ID."""
    results = {}
    for row in derive_records(table(spark, records), **options).collect():
        text = (
            split_message(row.record)[2].decode()
            if row.warc_type == "conversion"
            else None
        )
        results[int(row.refers_to.strip("<urn:test>"))] = (text, row.problem)
    return [results[i] for i in range(len(records))]


class ReferenceTextExtractor(HTMLParser):
    """Extract page text using the standard library's HTML parser."""

    INLINE = re.compile("a|b|i|em|strong|span|img|code|small|button|input|label|.*-.*")

    def __init__(self, markup):
        super().__init__()
        self.lines, self.hidden = [""], False
        self.feed(markup)
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(line.split()) for line in self.lines))
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.hidden = tag in ("script", "style")

    def handle_endtag(self, tag):
        self.hidden = False
        if tag not in ("script", "style") and not self.INLINE.fullmatch(tag):
            self.lines.append("")

    def handle_data(self, data):
        self.lines[-1] += "" if self.hidden else data


def test_derived_records_reference_source_response(spark):
    source = make_response(
        1,
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: a",
        "Set-Cookie: b,",
        "  c",
    )
    rows = derive_records(
        table(spark, [source, source]).withColumn("text", lit(1))
    ).collect()
    assert rows[:2] == rows[2:] and rows[0].record_id != rows[1].record_id
    blocks = {}
    for row in rows[:2]:
        version, headers, block = split_message(row.record)
        fields, blocks[row.warc_type] = headers_to_dict(headers), block
        assert (version, fields["warc-refers-to"], row.problem) == (
            "WARC/1.1",
            "<urn:test:1>",
            None,
        )
        assert (fields["warc-target-uri"], fields["warc-date"]) == (
            "http://example.org/1",
            "2025-02-03T04:05:06Z",
        )
        assert (fields["warc-block-digest"], fields["content-length"]) == (
            digest(block),
            str(len(block)),
        )
        assert row.source_payload_digest == digest(PAGE_HTML.encode())
    envelope = json.loads(blocks["metadata"])
    assert blocks["conversion"].decode() == PAGE_TEXT
    assert [tuple(header) for header in envelope["warc_headers"]] == split_message(
        source
    )[1]
    assert envelope["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["page"] == {
        "title": "Tea & cake",
        "links": [{"tag": "a", "url": "/x?a=1&b=2"}],
    }


def test_handles_encodings_and_malformed_records(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        make_response(
            0, PAGE_HTML.encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
        ),
        make_response(
            1,
            chunked,
            "Content-Encoding: gzip",
            "Transfer-Encoding: chunked",
            payload_digest=digest(compressed),
        ),
        make_response(
            2,
            PAGE_HTML.encode(),
            f"{HTML_CONTENT_TYPE}; charset=nonsense",
            payload_digest=digest(b"other"),
        ),
        make_response(3, b"\x89PNG", "Content-Type: image/png"),
        make_response(4, b"not zipped", "Content-Encoding: gzip"),
        make_response(5, b"", HTML_CONTENT_TYPE),
        make_response(6, b"", kind="request"),
        make_response(7, PAGE_HTML.encode())[:-1],
        None,
    ]
    rows = derive_records(table(spark, records)).collect()
    texts = {
        row.refers_to[-2]: split_message(row.record)[2].decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert texts == {"0": PAGE_TEXT, "1": PAGE_TEXT, "2": PAGE_TEXT, "5": ""}
    assert [row.refers_to[-2] for row in rows if row.warc_type == "metadata"] == list(
        "012345"
    )
    assert {row.refers_to: row.problem for row in rows if row.problem} == {
        "<urn:test:2>": "digest mismatch",
        "<urn:test:4>": "undecodable payload: broken gzip payload",
        "<urn:test:7>": "not a whole WARC record",
        None: "not a whole WARC record",
    }
    assert derive_records(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "broken",
    [
        "<a ",
        "<script>",
        "<!--",
        '<p x="',
        "<title ",
        "< ",
        "<a href ",
        "<style ",
        "<![CDATA[",
    ],
)
def test_parsing_large_malformed_page_does_not_hang(broken):
    assert Page.of(f"start {broken * 100_000}").text.startswith("start")


def test_extracts_full_text_or_reports_error(spark):
    page = PAGE_HTML.encode()
    gzip_header = "Content-Encoding: gzip"
    deflate_header = "Content-Encoding: deflate"
    valid_cases = {
        (gzip.compress(page[:99]) + gzip.compress(page[99:]) + b"\0\0", gzip_header),
        (b"".join(gzip.compress(bytes([byte])) for byte in page), gzip_header),
        (zlib.compress(page), deflate_header),
        (zlib.compress(page, wbits=-15), deflate_header),
        (gzip.compress(zlib.compress(page)), "Content-Encoding: deflate, GZIP"),
        *(
            (f"\ufeff{PAGE_HTML}".encode(encoding), HTML_CONTENT_TYPE)
            for encoding in ("utf-16le", "utf-16be", "utf-32le")
        ),
        (b'<meta charset="utf-16">' + page, HTML_CONTENT_TYPE),
        (page, f"{HTML_CONTENT_TYPE}; charset=idna"),
        (
            b'<script src="a.js"/><style />' + page,
            "Content-Type: application/xhtml+xml",
        ),
        (b"<style-guide><!--><script-x>" + page, HTML_CONTENT_TYPE),
        (page.replace(b"1 < 2", b"<![CDATA[1 < 2]]>"), HTML_CONTENT_TYPE),
    }
    gzip_error = "undecodable payload: broken gzip payload"
    cases = dict.fromkeys(valid_cases, (PAGE_TEXT, None)) | {
        (gzip.compress(page)[:99], gzip_header): (None, gzip_error),
        (gzip.compress(page) + b"and more", gzip_header): (None, gzip_error),
        (gzip.compress(b" " * 9_001), gzip_header): (
            None,
            "undecodable payload: payload too large",
        ),
        (gzip.compress(b" " * 9_000), gzip_header): ("", None),
        (page, "Content-Encoding: br"): (
            None,
            "undecodable payload: unknown content encoding br",
        ),
        (page, "Content-Length: 9000"): (PAGE_TEXT, "payload cut short"),
        (b"caf\xe9", HTML_CONTENT_TYPE): ("caf\ufffd", "bytes that are not utf-8"),
        ("ka".encode("utf-16le"), HTML_CONTENT_TYPE): ("k\0a\0", "null characters"),
        (b"ka<SCRIPT>lo", HTML_CONTENT_TYPE): ("ka", "unclosed script"),
        (b"ka<!-- lo", HTML_CONTENT_TYPE): ("ka", "unclosed comment"),
        (b"ka<b lo mi", HTML_CONTENT_TYPE): ("ka", "unclosed tag"),
    }
    records = [make_response(i, *case) for i, case in enumerate(cases)]
    invalid_length_record = re.sub(
        rb"Length: \d+", b"Length: " + b"9" * 5_000, make_response(len(cases), page)
    )
    actual = collect_extraction_results(
        spark, [*records, invalid_length_record], max_inflated_bytes=9_000
    )
    assert actual == [*cases.values(), (None, "not a whole WARC record")]


def test_corrupt_records_do_not_fail_the_job(spark):
    rng = random.Random(1)
    compressed = gzip.compress(PAGE_HTML.encode())
    chunked = b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    valid_messages = [
        b"Transfer-Encoding: gzip, chunked\r\n\r\n" + chunked,
        b"\r\n" + PAGE_HTML.encode(),
    ]
    mutations = [
        b"",
        b"\xff",
        b"\r\n",
        b"-",
        b"f" * 30,
        b"&#" + b"9" * 5_000,
        b"charset=utf-7 +2AA-",
    ]
    records = []
    for record_id in range(2_000):
        message = bytearray(rng.choice(valid_messages))
        for pos in rng.sample(range(len(message)), 2):
            message[pos : pos + 1] = rng.choice(mutations)
        headers = [
            ("WARC-Type", "response"),
            ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ]
        records.append(serialise_record(headers, b"HTTP/1.1 200 OK\r\n" + message))
    assert all(
        text is not None or problem
        for text, problem in collect_extraction_results(spark, records)
    )


def test_extracted_text_matches_stdlib_parser(spark, small_tables):
    pages = [
        row.html
        for row in spark.read.parquet(f"{small_tables}/pages.parquet").collect()
    ]
    pages += [
        PAGE_HTML,
        '<script src="a.js"/>ka<style-guide>lo</style-guide>',
        PAGE_HTML * 20_000,
    ]
    records = [
        make_response(i, page.encode(), HTML_CONTENT_TYPE)
        for i, page in enumerate(pages)
    ]
    assert collect_extraction_results(spark, records) == [
        (ReferenceTextExtractor(page).text, None) for page in pages
    ]
