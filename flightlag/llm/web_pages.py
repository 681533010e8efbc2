"""Parse archived HTTP responses and extract their headers, page text and links."""

import codecs
import html
import io
import re
import zlib
from dataclasses import dataclass

from flightlag.llm.inflating import GZIP_MAGIC, RAW, WRAPPED, DecompressingReader

# The elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# Use possessive quantifiers and accept end of input, so malformed markup parses in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NAME_END = r"(?![^\s/>])"
# Regions where normal parsing rules do not apply: comments, CDATA sections, and hidden
# elements that are not self-closing.
_SPECIAL_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|(?P<comment>\Z)))"
    r"|!\[CDATA\[(?P<literal>.*?)(?:\]\]>|\Z)"
    rf"|(?P<name>script|style|template){_NAME_END}{_ATTRIBUTES}"
    rf"(?:(?<=/)>|.*?(?:</(?P=name){_NAME_END}[^<>]*+>|(?P<element>\Z))))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES}){_NAME_END}{_ATTRIBUTES}(?:>|\Z)", re.I
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}(?:>|\Z)")
_TITLE = re.compile(rf"<title{_NAME_END}[^<>]*+>([^<]*+)", re.I)
_LINKING_TAG = re.compile(rf"<(a|area|link|img|iframe)\s({_ATTRIBUTES})", re.I)
_LINK_TARGET = re.compile(
    r"""(?<![\w-])(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
# Byte order marks and their encodings. Order matters: the UTF-32 LE BOM starts with UTF-16 LE's.
_BOM_ENCODINGS = (
    ((codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE), "utf-32"),
    ((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE), "utf-16"),
    (codecs.BOM_UTF8, "utf-8-sig"),
)

Headers = list[tuple[str, str]]


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    header_bytes, *rest = _HEADER_END.split(message, maxsplit=1)
    start_line, *lines = (
        header_bytes.decode(errors="replace").replace("\r\n", "\n").split("\n")
    )
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            headers.append((name.strip(), value.strip()))
    return start_line, headers, b"".join(rest)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    """Return the ``Content-Length``, or None if it is missing, invalid or implausibly large."""
    match = _CONTENT_LENGTH.fullmatch(fields.get("content-length", ""))
    return match and int(match[0])


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding. Raises `ValueError` if it is malformed."""
    chunks, offset = [], 0
    while True:
        line_end = body.index(b"\n", offset)
        size = int(body[offset:line_end].split(b";")[0], 16)
        if size < 0:
            raise ValueError("a chunk of negative size")
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[line_end + 1 : line_end + 1 + size])
        offset = body.index(b"\n", line_end + 1 + size) + 1


def decompress_payload(payload: bytes, fields: dict[str, str], max_bytes: int) -> bytes:
    """Decompress a payload according to its content and transfer encodings.

    Raises `ValueError` on an unknown encoding, corrupt or truncated data, or output over `max_bytes`.
    """
    encodings = (
        f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if encoding in ("gzip", "x-gzip", "deflate"):
            payload = _decompress(payload, encoding, max_bytes)
        elif encoding not in ("identity", "chunked"):
            raise ValueError(f"unknown content encoding {encoding}")
    return payload


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    # Many servers omit the zlib header that "deflate" requires.
    header = int.from_bytes(payload[:2])
    has_header = (
        payload.startswith(GZIP_MAGIC) or header & 0x0F00 == 0x0800 and header % 31 == 0
    )
    stream = DecompressingReader(
        io.BytesIO(payload), WRAPPED if has_header or encoding != "deflate" else RAW
    )
    content = bytearray()
    try:
        while len(content) <= max_bytes and (block := stream.read(1 << 16)):
            content += block
    except zlib.error as error:
        raise ValueError(f"broken {encoding} payload") from error
    if len(content) > max_bytes:
        raise ValueError("payload too large")
    return bytes(content)


def decode_payload(payload: bytes, content_type: str) -> tuple[str, str | None]:
    """Return the decoded text and a description of the decoding problem, if any.

    The charset comes from the byte order mark, falling back to the declared charset, then UTF-8.
    """
    bom_charsets = [
        charset for boms, charset in _BOM_ENCODINGS if payload.startswith(boms)
    ]
    # If the in-page declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    page_charsets = _CHARSET.findall(payload[:1024].decode("latin-1").lower())
    page_charsets = [
        name for name in page_charsets if not name.startswith(("utf-16", "utf-32"))
    ]
    candidates = [*bom_charsets, *_CHARSET.findall(content_type), *page_charsets]
    charset = next(filter(_is_charset, candidates), "utf-8")
    try:
        text = payload.decode(charset)
    except UnicodeError:
        return (
            payload.decode(charset, errors="replace"),
            f"bytes that are not {charset}",
        )
    return text, "null characters" if "\0" in text else None


def _is_charset(name: str) -> bool:
    try:
        b"\xff".decode(name, errors="replace")
    except (LookupError, UnicodeError):
        return False
    return True


@dataclass(frozen=True)
class Page:
    """A page's title, visible text (one line per block element) and links.

    If the page ends inside a tag, comment or hidden element, `unclosed` identifies which.
    """

    title: str | None
    text: str
    links: list[dict[str, str]]
    unclosed: str | None = None

    @classmethod
    def of(cls, markup: str) -> "Page":
        """Parse possibly malformed HTML, excluding scripts, styles and comments from the text."""
        unclosed = None

        def replace_special_markup(match: re.Match) -> str:
            nonlocal unclosed
            if match.lastgroup in ("comment", "element"):
                unclosed = (match["name"] or "comment").lower()
            return html.escape(match["literal"] or "")

        visible_markup = _SPECIAL_MARKUP.sub(replace_special_markup, markup)
        if _TAG.search(visible_markup, visible_markup.rfind(">") + 1):
            unclosed = unclosed or "tag"
        title = _TITLE.search(visible_markup)
        links = [
            {"tag": tag.lower(), "url": html.unescape(target[target.lastindex])}
            for tag, attributes in _LINKING_TAG.findall(visible_markup)
            if (target := _LINK_TARGET.search(attributes))
        ]
        lines = (
            _normalise_text(_TAG.sub("", block))
            for block in _BLOCK_TAG.split(visible_markup)
        )
        return cls(
            title and _normalise_text(title[1]),
            "\n".join(filter(None, lines)),
            links,
            unclosed,
        )


def _normalise_text(fragment: str) -> str:
    return " ".join(html.unescape(fragment).split())
