"""Tests for JSON parsing. The malformed files and type mismatches are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime

from pyspark.sql.types import ArrayType, StructType

from quaybook.plans.datasets import EVENTS
from quaybook.queries.monitoring import canonical_payload_hash
from quaybook.schemas import BOOLEAN, API_EVENT_SCHEMA, build_struct
from quaybook.sources.json_pages import parse_json, parse_page_ids
from quaybook.sources.json_text import canonicalize_json, json_paths
from tests.building import (
    append_input_rows,
    at,
    digest,
    make_files_df,
    make_page,
    make_response,
)
from tests.comparing import collect_dicts, values

VALID_PAGE = make_page("a")
EXPECTED_REJECTION_REASONS = {
    VALID_PAGE: None,
    b" \r\n\t" + VALID_PAGE + b"\n": None,
    make_page(): None,
    make_page({"id": 7}, {"id": ""}, {"id": "true"}, {"id": "1.5"}): None,
    rb'{"_embedded": {"events": [{"\u0069d": "a"}]}}': None,
    b"": "unreadable",
    b" ": "unreadable",
    b"null": "unreadable",
    b'"text"': "unreadable",
    b"<html>busy</html>": "unreadable",
    b"[" + VALID_PAGE + b"]": "unreadable",
    VALID_PAGE[:-1]: "unreadable",
    VALID_PAGE + b"x": "unreadable",
    VALID_PAGE + b"\n" + VALID_PAGE: "unreadable",
    VALID_PAGE + b"," + VALID_PAGE: "unreadable",
    VALID_PAGE + b"]}}": "unreadable",
    VALID_PAGE + b'],"0":[]}}': "unreadable",
    VALID_PAGE + b'],"other":[': "unreadable",
    b'{}],"file":[' + VALID_PAGE: "unreadable",
    b"\xef\xbb\xbf" + VALID_PAGE: "unreadable",
    VALID_PAGE.replace(b'"a"', b'"caf\xe9"'): "unreadable",
    VALID_PAGE.replace(b'"a"', b'"line\nbreak"'): "unreadable",
    VALID_PAGE.replace(b'"', b"'"): "unreadable",
    VALID_PAGE[:-1] + b', "x": NaN}': "unreadable",
    VALID_PAGE[:-1] + b', "x": 01}': "unreadable",
    VALID_PAGE[:-1] + b",}": "unreadable",
    b"{}": "no_events",
    b'{"_embedded": []}': "no_events",
    b'{"_embedded": {"events": null}}': "no_events",
    b'{"_embedded": {"events": ""}}': "no_events",
    b'{"_embedded": {"events": {"id": "a"}}}': "no_events",
    make_page("a", endpoint="Events"): "no_events",
    make_page("a", {}): "null_key",
    make_page("a", None): "null_key",
    make_page(5, "a"): "null_key",
    make_page(["a"]): "null_key",
    make_page({"id": True}): "null_key",
    make_page({"id": 1.0}): "null_key",
    make_page({"id": {"id": "a"}}): "null_key",
    make_page({"ID": "a"}): "null_key",
}
EVENT_LIST_SCHEMA = build_struct(events=ArrayType(API_EVENT_SCHEMA))
MIXED_TYPE_VALUES = [
    None,
    True,
    False,
    0,
    -12,
    10**25,
    1.0,
    2.5,
    1e300,
    [],
    [1],
    [{"id": "x"}],
    {},
    {"id": "y"},
    "",
    "true",
]
TEXTS = [
    "plain",
    "",
    " padded ",
    "two\nlines",
    "true",
    "19.30",
    "[live]",
    '{"a":1}',
    "é😀",
    '"quoted"',
]


def test_page_validation_is_all_or_nothing(spark):
    parsed_df = parse_page_ids(
        make_files_df(spark, EXPECTED_REJECTION_REASONS), "events"
    )
    assert values(parsed_df, "file", "reason") == list(
        enumerate(EXPECTED_REJECTION_REASONS.values())
    )


def test_complete_event_populates_all_columns(spark):
    classification = {
        name: {"id": name.upper()}
        for name in ("segment", "genre", "subGenre", "type", "subType")
    }
    start = {
        "localDate": "2026-03-05",
        "localTime": "19:30",
        "dateTime": "2026-03-05T19:30:00+01:00",
    }
    flags = {
        "dateTBD": True,
        "dateTBA": False,
        "timeTBA": True,
        "noSpecificTime": False,
    }
    event = {
        "id": "harbour-7",
        "name": "Harbour Nights",
        "type": "event",
        "url": "https://hall.example/7",
        "locale": "nl-nl",
        "_embedded": {
            "venues": [{"id": "pier"}, {"id": "dock"}],
            "attractions": [{"id": None}, {"id": "band"}],
        },
        "promoter": {"id": 494},
        "classifications": [classification, {"genre": {"id": "second"}}],
        "dates": {
            "start": start | flags,
            "status": {"code": "onsale"},
            "timezone": "CET",
            "spanMultipleDays": False,
        },
    }
    (row,) = values(
        EVENTS.parse(make_files_df(spark, [make_page(event)])), *EVENTS.schema.names
    )
    assert row[:8] == (
        "harbour-7",
        "Harbour Nights",
        "event",
        "https://hall.example/7",
        "nl-nl",
        "pier",
        None,
        "494",
    )
    assert row[8:13] == ("SEGMENT", "GENRE", "SUBGENRE", "TYPE", "SUBTYPE")
    assert row[13:17] == (
        date(2026, 3, 5),
        "19:30:00",
        datetime(2026, 3, 5, 18, 30, tzinfo=UTC),
        "CET",
    )
    assert row[17:] == (True, False, True, False, "onsale", False)


def generate_json_value(schema, rng, error_rate):
    if rng.random() < error_rate:
        return rng.choice(MIXED_TYPE_VALUES)
    if isinstance(schema, StructType):
        fields = rng.sample(schema.fields, len(schema) - rng.randrange(2))
        return {"unknown": rng.choice(MIXED_TYPE_VALUES)} | {
            f.name: generate_json_value(f.dataType, rng, error_rate) for f in fields
        }
    if isinstance(schema, ArrayType):
        return [
            generate_json_value(schema.elementType, rng, error_rate)
            for _ in range(rng.randrange(3))
        ]
    if schema == BOOLEAN:
        return rng.random() < 0.5
    return rng.choice(TEXTS) if rng.random() < error_rate else "text"


def reference_conform_to_schema(value, schema):
    if isinstance(schema, StructType):
        return (
            {
                f.name: reference_conform_to_schema(value.get(f.name), f.dataType)
                for f in schema
            }
            if type(value) is dict
            else None
        )
    if isinstance(schema, ArrayType):
        return (
            [
                reference_conform_to_schema(element, schema.elementType)
                for element in value
            ]
            if type(value) is list
            else None
        )
    if schema == BOOLEAN:
        return value if type(value) is bool else None
    return str(value) if type(value) in (str, int) else None


def reference_load_json(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(content.decode(), parse_constant=reject_constant)
    except ValueError:
        return None


def corrupt_content(content, rng):
    """Replace a random slice with up to two random bytes. The slice may be empty or extend to the end."""
    start = rng.randrange(len(content) + 1)
    end = start + rng.choice([0, 1, 2, rng.randrange(40), len(content)])
    return (
        content[:start]
        + bytes(rng.choices(b'{}[]",:\\ 019.e-tn\n\xff', k=rng.randrange(3)))
        + content[end:]
    )


def assert_parse_matches_reference(spark, contents):
    parsed_rows = collect_dicts(
        parse_json(make_files_df(spark, contents), EVENT_LIST_SCHEMA)
    )
    assert len(parsed_rows) == len(contents)
    for row in parsed_rows:
        content = contents[row["file"]]
        assert row["document"] == reference_conform_to_schema(
            reference_load_json(content), EVENT_LIST_SCHEMA
        ), content


def test_type_mismatch_nulls_only_the_affected_value(spark):
    rng = random.Random(1)
    documents = [
        generate_json_value(EVENT_LIST_SCHEMA, rng, error_rate)
        for error_rate in (0, 0.005, 0.02, 0.2)
        for _ in range(400)
    ]
    assert_parse_matches_reference(
        spark, [json.dumps(document).encode() for document in documents]
    )


def test_corrupted_files_are_parsed_only_if_still_valid_json(spark):
    rng = random.Random(14)
    documents = [
        json.dumps(generate_json_value(EVENT_LIST_SCHEMA, rng, 0.01)).encode()
        for _ in range(200)
    ]
    assert_parse_matches_reference(
        spark, [corrupt_content(document, rng) for document in documents * 20]
    )


def test_canonical_hash_ignores_whitespace_and_escapes_but_not_key_order(
    spark, tmp_path
):
    canonical = rb'{"b": "\u00e9/\n\u007f\ud83d\ude00", "a": [25.0, 7, null]}'
    reordered = b'{"a": 1, "b": 2}'
    responses = [
        make_response(1, '{"b":"é\\/\\u000a\x7f😀","a":[2.50e1,7,null]}'.encode()),
        *[make_response(2, canonical + b"\n", fetched_at=at(0))] * 2,
        make_response(3, b'{"b": 2, "a": 1}'),
        make_response(4, reordered),
        *(
            make_response(5 + i, body)
            for i, body in enumerate([b"", b"[NaN]", b'"\xe9"', b"{} {}"])
        ),
        make_response(10, None),
        make_response(11, reordered, file_type="csv"),
    ]
    append_input_rows(tmp_path, "api_responses", responses)
    assert values(canonical_payload_hash(spark, str(tmp_path))) == [
        (1, digest(canonical), len(canonical), 2),
        (2, digest(canonical), len(canonical), 2),
        (3, digest(b'{"b": 2, "a": 1}'), 16, 3),
        (4, digest(reordered), 16, 4),
        *((fetch_id, None, None, None) for fetch_id in range(5, 9)),
    ]


def test_json_paths_are_counted_at_any_depth(spark):
    contents = [b'{"a": [[1, 2.5], {"b": null}, {"b": true}], "c": []}', b"[1]", b"{"]
    assert values(json_paths(make_files_df(spark, contents))) == [
        (0, "a", "array", 1),
        (0, "a[]", "array", 1),
        (0, "a[]", "object", 2),
        (0, "a[].b", "boolean", 1),
        (0, "a[].b", "null", 1),
        (0, "a[][]", "number", 2),
        (0, "c", "array", 1),
    ]


def make_nested_arrays(depth):
    return b"[" * depth + b"]" * depth


def test_parses_valid_pages_exceeding_spark_parser_limits(spark):
    ignored_values = [
        b'"' + b"x" * 21_000_000 + b'"',
        make_nested_arrays(1100),
        make_nested_arrays(50_000),
        b"7" * 1100,
        b"7" * 5000 + b".5",
    ]
    contents = [
        VALID_PAGE[:-1] + b', "other": ' + value + b"}" for value in ignored_values
    ]
    long_name, long_id = "y" * 21_000_000, 10**40
    contents += [make_page({"id": "a", "name": long_name})]
    contents += [make_page({"id": long_id, "name": name}) for name in ("x", "[live]")]
    malformed_contents = [
        contents[2][:-1],
        contents[2].replace(b"[]", b"[NaN]"),
        contents[2].replace(b"[]", b"[}"),
    ]
    parsed_df = EVENTS.parse(make_files_df(spark, [*contents, *malformed_contents]))
    assert [
        row[1:]
        for row in values(
            parsed_df.selectExpr("file", "cause", "event_id", "length(event_name)")
        )
    ] == [
        *[(None, "a", None)] * len(ignored_values),
        (None, "a", len(long_name)),
        (None, str(long_id), 1),
        (None, str(long_id), 6),
        *[("malformed_json", None, None)] * len(malformed_contents),
    ]


def test_canonicalize_json_preserves_integers_and_emits_only_valid_json():
    assert canonicalize_json(b'[-0,1e999,-1E+999,2.50,1e2,"\\u0041,:",{"a":null}]') == (
        b'[-0, 1e999, -1E+999, 2.5, 100.0, "A,:", {"a": null}]'
    )
    for content in (b"7" * 4301, make_nested_arrays(50_000)):
        assert canonicalize_json(b" " + content) == content
    for content in (
        b"[NaN]",
        b"[-0, Infinity]",
        b"-0 1",
        make_nested_arrays(50_000) + b"]",
        make_nested_arrays(50_000)[:-1],
    ):
        assert canonicalize_json(content) is None


def test_json_paths_handles_huge_integers_and_deep_nesting(spark):
    content = b'{"n": ' + b"7" * 4301 + b', "deep": ' + make_nested_arrays(1500) + b"}"
    paths = values(
        json_paths(make_files_df(spark, [content])), "json_path", "json_type"
    )
    assert paths == [
        *(("deep" + "[]" * depth, "array") for depth in range(1500)),
        ("n", "number"),
    ]
