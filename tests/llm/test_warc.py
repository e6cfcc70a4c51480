"""The responses are synthetic test data, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import json
import time
from hashlib import sha256

import pyarrow as pa
import pytest

from quaybook.llm import web_pages
from quaybook.llm.warc import (
    digest,
    parse_record,
    read_warc,
    serialize_record,
    write_warc,
)
from quaybook.llm.warc_derivatives import build_derivatives, derive_records
from quaybook.llm.web_pages import Page
from tests.building import make_df
from tests.comparing import values
from tests.llm.documents import LONG_TEXT

MARKUP = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><meta name=author content='A. Example'>
<script>var t = "</p>";</script></head><body><!-- <p>hidden --><h1>Café</h1><p title="a > b">One
<b>bold</b>ly, 1 < 2<br>and <a HREF="/next?a=1&amp;b=2">the <i>next</i> page</a></p>"""
TEXT = "Tea & cake\nCafé\nOne boldly, 1 < 2\nand the next page"


def make_response_record(
    body,
    http_headers="Content-Type: text/html; charset=utf-8",
    status="200 OK",
    fields=None,
):
    block = f"HTTP/1.1 {status}\r\n{http_headers}\r\n\r\n".encode() + body
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2031-01-02T03:04:05Z",
        "WARC-Target-URI": "https://tea.example/",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{sha256(body).hexdigest()}",
    }
    return serialize_record(warc_headers | (fields or {}), block)


def extract_derived_texts(record):
    return [
        parse_record(row["record"]).body.decode()
        for row in build_derivatives(record)[1:]
    ]


def test_digest_is_base32_encoded_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_response_yields_two_linked_records_with_original_headers():
    source = make_response_record(
        MARKUP.encode(), "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    )
    metadata, conversion = (
        parse_record(row["record"]) for row in build_derivatives(source)
    )
    for record, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.get("warc-type") == warc_type
        assert record.get("WARC-Refers-To") == "<urn:example:1>"
        assert record.get("WARC-Target-URI") == "https://tea.example/"
        assert record.get("WARC-Date") == "2031-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == digest(record.body)
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).fields)
    assert http["Headers"] == {"Content-Type": "text/html", "Vary": ["a", "b, c"]}
    assert (http["Entity-Digest"], http["Entity-Digest-Matches"]) == (
        digest(MARKUP.encode()),
        True,
    )
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Tea & cake",
            "Metas": [{"name": "author", "content": "A. Example"}],
        },
        "Links": [{"url": "/next?a=1&b=2", "text": "the next page"}],
    }


def test_payloads_are_dechunked_decompressed_and_decoded():
    compressed = gzip.compress("<meta charset=iso-8859-1>é".encode("latin-1"))
    chunked = b"".join(
        b"%x;x=y\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    assert extract_derived_texts(
        make_response_record(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        )
    ) == ["é"]
    assert extract_derived_texts(
        make_response_record(b"a joined\nbody", "Transfer-Encoding: chunked")
    ) == ["a joined body"]
    assert extract_derived_texts(
        make_response_record(b"<b>\xff\n", "Content-Type: text/plain; charset=nonsense")
    ) == ["<b>�\n"]
    assert extract_derived_texts(make_response_record(b"")) == [""]


@pytest.mark.parametrize(
    ("coding", "codec"), [("br", "brotli"), ("zstd", "zstd"), ("gzip", "gzip")]
)
def test_common_content_encodings_are_decompressed_within_size_limit(
    coding, codec, monkeypatch
):
    def compress(data):
        return pa.compress(data, codec, asbytes=True)

    assert extract_derived_texts(
        make_response_record(
            compress(LONG_TEXT.encode()), f"Content-Encoding: {coding}"
        )
    ) == [LONG_TEXT]
    assert extract_derived_texts(
        make_response_record(
            compress(gzip.compress(b"tea")), f"Content-Encoding: gzip, {coding.upper()}"
        )
    ) == ["tea"]
    assert extract_derived_texts(
        make_response_record(b"", f"Content-Encoding: {coding}")
    ) == [""]
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", 100)
    for body, expected_error in [
        (compress(bytes(101)), "inflates"),
        (b"\xff" * 9, "damaged"),
    ]:
        (row,) = build_derivatives(
            make_response_record(body, f"Content-Encoding: {coding}")
        )
        assert expected_error in row["problem"]


@pytest.mark.parametrize(
    ("label", "encoding", "text"),
    [
        ("ISO-8859-1", "cp1252", "“5 €”"),
        ("us-ascii", "cp1252", "café"),
        ("gb2312", "gbk", "镕炉"),
        ("Shift_JIS", "cp932", "①"),
        ("euc-kr", "cp949", "똠"),
        ("utf-16", "utf-8", "café"),
    ],
)
def test_meta_charset_is_resolved_using_browser_rules(label, encoding, text):
    assert extract_derived_texts(
        make_response_record(
            f"<meta charset={label}>{text}".encode(encoding), "Content-Type: text/html"
        )
    ) == [text]


def test_content_type_header_can_declare_utf16():
    assert extract_derived_texts(
        make_response_record(
            "café".encode("utf-16-be"), "Content-Type: text/plain; charset=UTF-16BE"
        )
    ) == ["café"]


def test_only_successful_text_responses_are_converted():
    assert (
        extract_derived_texts(make_response_record(b"gone", status="404 Not Found"))
        == []
    )
    assert (
        extract_derived_texts(make_response_record(b"x", "Content-Type: image/png"))
        == []
    )
    assert (
        build_derivatives(make_response_record(b"x", fields={"WARC-Type": "request"}))
        == []
    )


def test_reports_digest_mismatches_and_invalid_records(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", 100)
    assert [
        row["source_intact"]
        for row in build_derivatives(
            make_response_record(b"cake").replace(b"cake", b"fake")
        )
    ] == [False] * 2
    record_without_digests = make_response_record(
        b"cake", fields={"WARC-Block-Digest": None, "WARC-Payload-Digest": None}
    )
    assert [
        row["source_intact"] for row in build_derivatives(record_without_digests)
    ] == [None] * 2
    for record, expected_error in [
        (make_response_record(b"cake")[:-6], "cut off"),
        (make_response_record(b"\xff\xff", "Content-Encoding: gzip"), "damaged"),
        (
            make_response_record(gzip.compress(bytes(101)), "Content-Encoding: gzip"),
            "inflates",
        ),
        (serialize_record({"WARC-Type": "response"}, b"a name lookup"), "HTTP"),
    ]:
        (row,) = build_derivatives(record)
        assert expected_error in row["problem"]


@pytest.mark.parametrize(
    "piece",
    ["<a href=x ", '<p a="', "<!--", "<script ", "<a href=x>", "<title ", "<meta a b"],
)
def test_parsing_unclosed_markup_is_not_quadratic(piece):
    start_time = time.process_time()
    Page.parse(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_derivatives_round_trip_through_warc_files(spark, tmp_path):
    sources = [
        make_response_record(MARKUP.encode()),
        make_response_record(MARKUP.encode()),
        make_response_record(LONG_TEXT.encode()),
        None,
        b"",
        b"junk",
    ]
    records_df = make_df(
        spark,
        "record binary, problem int, refers_to int",
        [(source, 1, None) for source in sources],
    )
    output_dir = tmp_path / "derived"
    index_df = write_warc(
        derive_records(records_df.repartition(2)).selectExpr("*", "'clash' AS offset"),
        str(output_dir),
    )
    assert (
        values(index_df.filter("length = 0"), "problem")
        == ["no complete WARC header"] * 3
    )
    for name, offset, length, record_id in values(
        index_df.filter("length > 0"), "file", "offset", "length", "record_id"
    ):
        gzip_member = (output_dir / name).read_bytes()[offset : offset + length]
        assert (
            parse_record(gzip.decompress(gzip_member)).get("WARC-Record-ID")
            == record_id
        )
    expected = [
        row["record"] for source in sources[:3] for row in build_derivatives(source)
    ]
    assert values(read_warc(index_df, str(output_dir)), "record") == sorted(expected)


def test_corrupt_file_yields_records_up_to_first_error(spark, tmp_path):
    first = make_response_record(b"holds\r\n\r\nWARC/1.1\r\n\r\n")
    second = make_response_record(b"second")
    contents = {
        "a.warc": first + second,
        "b.warc": first + second[:-9],
        "c.warc.gz": gzip.compress(first) + b"junk",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result_df = read_warc(
        make_df(
            spark, "file string", [(name,) for name in [*contents, "d.warc", None]]
        ),
        str(tmp_path),
    )
    assert values(
        result_df.selectExpr("left(file, 1)", "number", "record", "problem IS NOT NULL")
    ) == [
        ("a", 0, first, False),
        ("a", 1, second, False),
        ("b", 0, first, False),
        ("b", 1, None, True),
        ("c", 0, first, False),
        ("c", 1, None, True),
        ("d", 0, None, True),
    ]


def test_empty_input_returns_empty_index(spark, tmp_path):
    index_df = write_warc(
        derive_records(make_df(spark, "record binary", [])), str(tmp_path / "none")
    )
    assert values(index_df) == values(read_warc(index_df, str(tmp_path / "none"))) == []
