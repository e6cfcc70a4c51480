"""Extract a page's text, title and links from an HTTP response body. Malformed HTML is parsed in linear time."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa

from quaybook.llm.warc import MalformedRecord, Message

# Bodies that decompress beyond this size are reported as malformed, so a decompression bomb cannot crash a task.
MAX_INFLATED_BYTES = 2**28

# Maps declared encodings to the supersets that browsers use instead (WHATWG Encoding Standard).
ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}

# HTML elements that introduce a line break in the extracted text.
BLOCK_ELEMENTS = """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th title tr
    ul""".split()

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(?:/?([a-zA-Z][^\s/<>]*+)|[!?])({_ATTRIBUTES})>")
_TITLE = re.compile(rf"<title\b{_ATTRIBUTES}>([^<]*)", re.I)
_META = re.compile(rf"<meta\b({_ATTRIBUTES})>", re.I)
_ANCHOR = re.compile(rf"<a\s({_ATTRIBUTES})>((?:[^<]++|<(?!/?a[\s>]))*+)", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*|\r)?\n")
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 2**16


@dataclass(frozen=True)
class Page:
    """A parsed HTML page: its visible text (one line per block element), title, meta tags and links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]

    @classmethod
    def parse(cls, markup: str) -> Page:
        markup = _HIDDEN_CONTENT.sub("", markup)
        title_match = _TITLE.search(markup)
        anchors = (
            (_parse_attributes(attributes), inner)
            for attributes, inner in _ANCHOR.findall(markup)
        )
        return cls(
            text="\n".join(_lines(markup)),
            title=title_match and " ".join(_lines(title_match[1])),
            metas=list(map(_parse_attributes, _META.findall(markup))),
            links=[
                {"url": tag["href"], "text": " ".join(_lines(inner))}
                for tag, inner in anchors
                if "href" in tag
            ],
        )


def decode_transfer_encoding(response: Message) -> bytes:
    """Decode a chunked body if needed. Crawlers often store it already decoded but keep the header."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(response.body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(response.body[header.end() : offset])
    return (
        b"".join(chunks)
        if header or chunks and offset + len(b"\r\n") >= len(response.body)
        else response.body
    )


def decode_payload(response: Message, payload: bytes) -> str:
    """Decompress and decode the payload, trying the BOM, header charset, markup charset and UTF-8 in that order."""
    for coding in reversed(
        (response.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        payload = payload if coding == "identity" else _decompress(payload, coding)
    bom_encodings = [
        encoding for bom, encoding in _BOM_ENCODINGS.items() if payload.startswith(bom)
    ]
    # If the declaration is readable as single-byte text, the page cannot really be UTF-16 or UTF-32.
    markup_encodings = [
        name
        for name in _iter_declared_encodings(payload[:1024].decode("latin-1"))
        if name[:6] not in ("utf-16", "utf-32")
    ]
    for encoding in [
        *bom_encodings,
        *_iter_declared_encodings(response.get("Content-Type") or ""),
        *markup_encodings,
    ]:
        with suppress(LookupError, UnicodeError):
            return payload.decode(encoding, "replace")
    return payload.decode(errors="replace")


def _iter_declared_encodings(text: str) -> Iterator[str]:
    """Yield the codec name to use for each recognized charset declared in the text."""
    for label in _CHARSET.findall(text):
        with suppress(LookupError):
            name = codecs.lookup(label).name
            yield ENCODING_SUPERSETS.get(name, name)


def _decompress(payload: bytes, coding: str) -> bytes:
    if coding in ("gzip", "x-gzip", "deflate"):
        decompressed = _decompress_with_zlib(payload)
    elif coding in _ARROW_CODECS:
        decompressed = _decompress_with_arrow(payload, _ARROW_CODECS[coding])
    else:
        raise MalformedRecord(f"the content coding {coding} is not supported")
    if decompressed is None:
        raise MalformedRecord("the compressed body is damaged")
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise MalformedRecord(
            f"the body inflates to more than {MAX_INFLATED_BYTES} bytes"
        )
    return decompressed


def _decompress_with_zlib(payload: bytes) -> bytes | None:
    # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return zlib.decompressobj(wbits).decompress(payload, MAX_INFLATED_BYTES + 1)
    return None


def _decompress_with_arrow(payload: bytes, codec: str) -> bytes | None:
    decompressed = bytearray()
    with suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(payload), codec
    ) as stream:
        while len(decompressed) <= MAX_INFLATED_BYTES and (
            chunk := stream.read(_READ_BYTES)
        ):
            decompressed += chunk
        return bytes(decompressed)
    return None


def _lines(
    markup: str, block_elements: frozenset[str] = frozenset(BLOCK_ELEMENTS)
) -> list[str]:
    tokens = _TAG.split(markup.replace("\n", " "))
    del tokens[2::3]
    tokens[1::2] = [
        "\n" if name and name.lower() in block_elements else "" for name in tokens[1::2]
    ]
    return [
        " ".join(words)
        for line in html.unescape("".join(tokens)).split("\n")
        if (words := line.split())
    ]


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }
