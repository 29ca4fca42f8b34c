"""Extract a page's text, title and links from an HTTP response body.

The regexes run in linear time even on malformed markup: unclosed content extends to the page's end.
"""

import html
import re
import zlib
from dataclasses import dataclass

from hailstat.llm.warc import Message

MAX_DECOMPRESSED_BYTES = 64 << 20
HTML_TYPES = ("text/html", "application/xhtml+xml")

# HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title "
    "tr ul"
).split()
_HIDDEN_CONTENT = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))"
)
_BLOCK_TAG = re.compile(rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^<>]*>")
_TAG = re.compile(r"<[A-Za-z/!?][^<>]*>")
_TITLE = re.compile(r"(?i)<title\b[^<>]*>([^<]*)")
_LINK = re.compile(
    r"""(?i)<(a|area|link|img|iframe)\b[^<>]*?\s(?:href|src)\s*=\s*("[^"<]*"|'[^'<]*'|[^\s<>]+)"""
)
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w-]+)""")


@dataclass(frozen=True)
class Page:
    """The visible text, title and outgoing links of a web page."""

    text: str
    title: str | None
    links: list[dict[str, str]]


def parse_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response, or return None for other content types.

    A missing content type defaults to HTML. Raises ValueError if the body can't be decoded.
    """
    content_type = response.get("Content-Type") or HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    source = _decode_payload(
        _decompress_payload(extract_payload(response), response), content_type
    )
    if media_type not in HTML_TYPES:
        return Page(source, None, [])

    markup = " ".join(_HIDDEN_CONTENT.sub("", source).split())
    lines = html.unescape(_TAG.sub("", _BLOCK_TAG.sub("\n", markup))).split("\n")
    title_match = _TITLE.search(markup)
    return Page(
        "\n".join(filter(None, map(str.strip, lines))),
        title_match and html.unescape(title_match[1]).strip(),
        [
            {"element": element.lower(), "url": html.unescape(url.strip("\"'"))}
            for element, url in _LINK.findall(markup)
        ],
    )


def extract_payload(response: Message) -> bytes:
    """Return the body with chunked encoding removed. Raises ValueError on malformed chunks."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    body, chunks, offset = response.body, [], 0
    while (line_end := body.find(b"\r\n", offset)) >= 0:
        size = int(body[offset:line_end].partition(b";")[0], 16)
        if size <= 0:
            break
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        offset = line_end + size + 4
    return b"".join(chunks)


def _decompress_payload(payload: bytes, response: Message) -> bytes:
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError("the compressed body is damaged") from error
    if decompressor.unconsumed_tail:
        raise ValueError(f"the body inflates to over {MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's declared charset, then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        return payload.decode(
            charset_match[1] if charset_match else "utf-8-sig", "replace"
        )
    except (LookupError, UnicodeError):
        return payload.decode("utf-8-sig", "replace")
