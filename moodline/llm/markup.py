"""Extract plain text, titles and links from HTTP payloads."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower
from pyspark.sql.pandas.types import from_arrow_type

_PAGE_TYPE = pa.struct(
    dict.fromkeys(["text", "title", "problem"], pa.string())
    | {"links": pa.list_(pa.string())}
)

# Payloads that decompress beyond this size are rejected as decompression bombs.
_MAX_INFLATED_BYTES = 256 * 1024 * 1024

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)

_TAG_END = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_NON_VISIBLE_HTML = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(?i:(script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)))",
    re.DOTALL,
)
_TITLE = re.compile(rf"<(?i:title)(?=[\s>]){_TAG_END}([^<]*)")
_LINK = re.compile(
    r"""<[Aa]\s(?:[^<>]*?\s)?(?i:href)\s*=\s*("[^"<]*|'[^'<]*|[^\s<>]+)"""
)
# HTML elements that start a new line.
_BLOCKS = """address article aside blockquote br dd div dl dt fieldset figcaption figure footer form
    h[1-6] header hr li main nav ol option p pre section table td th title tr ul""".split()
_BLOCK_TAG = re.compile(rf"</?(?i:{'|'.join(_BLOCKS)})(?=[\s/>]){_TAG_END}")
_OTHER_TAG = re.compile(rf"<[A-Za-z/!?]{_TAG_END}")
_SPACES = re.compile("  +")


def parse_page(payload: Column, content_type: Column, encodings: Column) -> Column:
    """Parse a payload into (text, title, links, problem) using its content type and encodings.

    HTML is stripped of markup, with one line per block element. Other text is left unchanged.
    Non-text or undecodable payloads have a null ``text`` and the reason in ``problem``.
    """

    @arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_pages(
        payloads: pa.Array, content_types: pa.Array, codings: pa.Array
    ) -> pa.Array:
        rows = zip(payloads, content_types.to_pylist(), codings.to_pylist())
        return pa.array(
            [_parse_payload(payload.as_py(), *headers) for payload, *headers in rows],
            _PAGE_TYPE,
        )

    headers = (lower(coalesce(value, lit(""))) for value in (content_type, encodings))
    return parse_pages(coalesce(payload, lit(b"")), *headers)


def _parse_payload(payload: bytes, content_type: str, encodings: str) -> dict:
    is_html = "html" in content_type or not content_type
    if not is_html and not content_type.startswith("text/"):
        return {"problem": "not text"}
    try:
        source = _decode(_decompress_payload(payload, encodings), content_type)
    except (ValueError, zlib.error):
        return {"problem": "unreadable encoding"}
    return _parse_html(source) if is_html else {"text": source}


def _decompress_payload(payload: bytes, encodings: str) -> bytes:
    for coding in reversed(encodings.replace(",", " ").split()):
        if coding == "chunked" and _CHUNK_SIZE.match(payload):
            payload = b"".join(_iter_http_chunks(payload))
        elif coding in ("gzip", "x-gzip", "deflate"):
            decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
            payload = decompressor.decompress(payload, _MAX_INFLATED_BYTES)
            if decompressor.unconsumed_tail:
                raise ValueError(coding)
        elif coding not in ("chunked", "identity"):
            raise ValueError(coding)
    return payload


def _iter_http_chunks(payload: bytes) -> Iterator[bytes]:
    position = 0
    while (header := _CHUNK_SIZE.match(payload, position)) and (
        size := int(header[1], 16)
    ):
        position = min(header.end() + size, len(payload))
        yield payload[header.end() : position]


def _decode(payload: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    if charset and charset[1].lower() != "utf-8":
        with suppress(LookupError, UnicodeError):
            payload = payload.decode(charset[1], "replace").encode()
    return payload.decode("utf-8-sig", "replace")


def _parse_html(source: str) -> dict:
    source = _NON_VISIBLE_HTML.sub("", source)
    for whitespace in "\t\n\f\r":
        source = source.replace(whitespace, " ")
    title = _TITLE.search(source)
    plain_text = _SPACES.sub(" ", _OTHER_TAG.sub("", _BLOCK_TAG.sub("\n", source)))
    return {
        "text": html.unescape(
            "\n".join(filter(None, map(str.strip, plain_text.split("\n"))))
        ),
        "title": title and html.unescape(" ".join(title[1].split())),
        "links": [
            link.lstrip("\"'").replace("&amp;", "&") for link in _LINK.findall(source)
        ],
    }
