"""Tests for CSV parsing. The malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date
from io import StringIO

from quaybook.plans.datasets import CSV_EXPORTS
from quaybook.sources.csv_files import explode_cells, explode_headers, parse_csv
from tests.building import make_files_df
from tests.comparing import values


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    fragments = ["a", "007", " ", ",", '"', "\n", "\r\n", "\\", "é😀", ""]
    tables, contents = [], []
    for _ in range(300):
        num_columns = rng.randint(2, 4)
        num_rows = rng.randint(1, 5)
        tables.append(
            [
                ["".join(rng.choices(fragments, k=3)) for _ in range(num_columns)]
                for _ in range(num_rows)
            ]
        )
        buffer = StringIO(newline="")
        writer_options = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        }
        csv.writer(buffer, **writer_options).writerows(tables[-1])
        contents.append(buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"])))
    parsed_rows = values(
        parse_csv(make_files_df(spark, contents)), "file", "header", "records"
    )
    assert [[header, *records] for _, header, records in parsed_rows] == tables


def test_large_file_and_long_field_are_not_truncated(spark):
    content = (
        b"id,note\n" + b'1,"a ""b"""\n' * 50_000 + b'2,"' + b'x""\n' * 50_000 + b'"'
    )
    sizes_df = parse_csv(make_files_df(spark, [content])).selectExpr(
        "size(records)", "length(element_at(records, -1)[1])"
    )
    assert values(sizes_df) == [(50_001, 150_000)]


def test_unreadable_files_produce_no_cells(spark):
    malformed_contents = [
        b"",
        b"\n\n",
        b"\xef\xbb\xbf",
        b"a\n1\n2,3\n",
        b'a\n"open\n',
        b'a\n"x"y\n',
        b"a\ncaf\xe9\n",
    ]
    parsed_df = parse_csv(make_files_df(spark, malformed_contents))
    assert values(parsed_df, "reason") == ["unreadable"] * len(malformed_contents)
    assert explode_cells(parsed_df).isEmpty()


def test_blank_lines_are_skipped_and_empty_or_missing_fields_are_null(spark):
    assert values(
        explode_cells(
            parse_csv(make_files_df(spark, [b'\na,b\r\n\r\n"", 1\n2', b"only,header"]))
        )
    ) == [
        (0, 1, 1, "a", None),
        (0, 1, 2, "b", " 1"),
        (0, 2, 1, "a", "2"),
        (0, 2, 2, "b", None),
    ]


def test_header_collisions_are_detected_per_file(spark):
    headers_df = explode_headers(
        parse_csv(make_files_df(spark, [b"eventId,Event ID,,#,name", b"event_id"]))
    )
    assert values(headers_df, "file", "column_no", "snake_name", "collides") == [
        (0, 1, "event_id", True),
        (0, 2, "event_id", True),
        (0, 3, "", True),
        (0, 4, "", True),
        (0, 5, "name", False),
        (1, 1, "event_id", False),
    ]


def test_exports_are_typed_by_header_and_invalid_files_are_fully_rejected(spark):
    contents = [
        b"Local Date,other,eventId,dateTBD\n2026-08-14,x,a,TRUE\n14.08.2026,y,b,yes\n",
        b"event_id\n",
        b"event_id,name\na,x\n,y\n",
        b"name\nx\n",
        b"event_id,Note,note\na,1,2\n",
        b'event_id\n"a',
    ]
    records_df = CSV_EXPORTS.parse(make_files_df(spark, contents))
    assert values(
        records_df, "file", "reason", "row_count", "event_id", "local_date", "date_tbd"
    ) == [
        (0, None, 2, "a", date(2026, 8, 14), True),
        (0, None, 2, "b", None, None),
        (1, None, 0, None, None, None),
        (2, "null_key", None, None, None, None),
        (3, "null_key", None, None, None, None),
        (4, "header_clash", None, None, None, None),
        (5, "unreadable", None, None, None, None),
    ]
