"""Tests for parsing Parquet from bytes and loading files by type. The corrupt files are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date, time
from io import BytesIO, StringIO

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quaybook.plans.housekeeping import create_export_tables
from quaybook.plans.ingest import ingest_folder
from quaybook.queries import files
from quaybook.schemas import LEDGER_SCHEMA, PARQUET_EXPORT_SCHEMA
from quaybook.sources.formats import compute_file_shapes, load_files
from quaybook.sources.parquet_files import RECORDS_PER_BATCH, parse_parquet
from quaybook.sources.tables import read_tables
from tests.building import (
    NOON,
    append_input_rows,
    at,
    write_landing_files,
    make_files_df,
    make_df,
    job,
    to_parquet_bytes,
    seed_lake,
    make_raw_object,
)
from tests.comparing import data_dir, collect_dicts, run_sql, values

SEATS_PARQUET = to_parquet_bytes(
    pa.table({"seats": [3, None], "event_id": ["a", "a"], "further": [1.5, 2.5]})
)


def make_input_tables(spark, input_dir, contents):
    """Write and read back `job_ledger` and `raw_objects` for file contents keyed by `source/name.type`."""
    jobs = [
        job(name, source_system=name.split("/")[0], file_type=name.split(".")[1])
        for name in contents
    ]
    raw_objects = [
        make_raw_object(name, content)
        for name, content in contents.items()
        if content is not None
    ]
    append_input_rows(input_dir, "job_ledger", jobs)
    append_input_rows(input_dir, "raw_objects", raw_objects)
    return read_tables(spark, str(input_dir), "job_ledger", "raw_objects")


def test_parquet_columns_are_matched_by_exact_name_and_type(spark):
    encoded_table = pa.table(
        {"event_id": pa.array(["b"]).dictionary_encode(), "event_datetime": [NOON]}
    )
    contents = [
        SEATS_PARQUET,
        to_parquet_bytes(
            pa.table(
                {"seats": ["3"], "Event_ID": ["c"], "local_date": [date(2026, 8, 14)]}
            )
        ),
        to_parquet_bytes(encoded_table, use_deprecated_int96_timestamps=True),
        to_parquet_bytes(encoded_table.slice(0, 0)),
        SEATS_PARQUET[:-9],
        b"PAR1" + bytes(40) + SEATS_PARQUET[44:],
        b"",
    ]
    records_df = parse_parquet(make_files_df(spark, contents), PARQUET_EXPORT_SCHEMA)
    assert values(
        records_df,
        "file",
        "record_no",
        "event_id",
        "seats",
        "local_date",
        "event_datetime",
        "reason",
    ) == [
        (0, 1, "a", 3, None, None, None),
        (0, 2, "a", None, None, None, None),
        (1, 1, None, None, date(2026, 8, 14), None, None),
        (2, 1, "b", None, None, NOON, None),
        *(
            (file_id, None, None, None, None, None, "unreadable")
            for file_id in (4, 5, 6)
        ),
    ]


def test_records_keep_source_file_across_batch_boundaries(spark):
    row_counts = [3, RECORDS_PER_BATCH + 1, 0, RECORDS_PER_BATCH - 1, 2, 0]
    contents = [
        to_parquet_bytes(pa.table({"seats": pa.repeat(file_id, count)}))
        for file_id, count in enumerate(row_counts)
    ]
    records_df = parse_parquet(
        make_files_df(spark, contents).coalesce(1), PARQUET_EXPORT_SCHEMA
    )
    expected = [
        (file_id, file_id, count) for file_id, count in enumerate(row_counts) if count
    ]
    assert values(records_df.groupBy("file", "seats").count()) == expected


def test_load_parquet_files_matches_per_file_pyarrow_reads(spark):
    input_dir, expected = data_dir("sf0.01"), {}
    for row in run_sql(
        "FROM raw_objects WHERE file_path LIKE '%.parquet'", input_dir
    ).to_pylist():
        if reference_shape("parquet", row["content"])[0] == "loaded":
            for record_no, record in enumerate(
                pq.read_table(BytesIO(row["content"])).to_pylist(), start=1
            ):
                expected[row["file_path"], record_no] = tuple(
                    map(record.get, PARQUET_EXPORT_SCHEMA.names)
                )
    assert expected
    assert values(files.load_parquet_files(spark, input_dir)) == [
        (*key, *expected[key]) for key in sorted(expected)
    ]


def test_load_outcome_is_reported_per_file(spark, tmp_path):
    contents = {
        "s/a.json": b'{"x": [1, 2], "y": null}',
        "s/b.json": b"{}",
        "s/c.json": b"[1]",
        "s/d.csv": b"a,b,c\n1\n2\n",
        "s/e.csv": b"",
        "s/f.parquet": SEATS_PARQUET,
        "s/g.parquet": b"{}",
        "s/h.parquet": None,
        "s/i.xml": None,
        "s/j.JSON": b"{}",
    }
    assert [
        row[2:]
        for row in values(
            compute_file_shapes(*make_input_tables(spark, tmp_path, contents))
        )
    ] == [
        ("loaded", 1, 2),
        ("loaded", 1, 0),
        ("unreadable", None, None),
        ("loaded", 2, 3),
        ("unreadable", None, None),
        ("loaded", 2, 3),
        ("unreadable", None, None),
        ("missing", None, None),
        ("unsupported", None, None),
        ("unsupported", None, None),
    ]


def reference_shape(file_type, content):
    if file_type not in ("json", "csv", "parquet"):
        return "unsupported", None, None
    if content is None:
        return "missing", None, None
    try:
        if file_type == "json":
            return "loaded", 1, len(json.loads(content.decode()).keys())
        if file_type == "parquet":
            return "loaded", *pq.read_table(BytesIO(content)).shape
        header, *records = filter(
            None,
            csv.reader(StringIO(content.decode("utf-8-sig"), newline=""), strict=True),
        )
        if all(len(fields) <= len(header) for fields in records):
            return "loaded", len(records), len(header)
    except (ValueError, AttributeError, OSError, csv.Error):
        pass
    return "unreadable", None, None


def test_landed_file_shapes_match_python_reference(spark):
    input_dir = data_dir("sf0.1")
    jobs = run_sql(
        "FROM job_ledger LEFT JOIN raw_objects USING (file_path) WHERE bronze_status = 'completed'",
        input_dir,
    )
    expected = [
        (
            row["ingestion_id"],
            row["file_type"],
            *reference_shape(row["file_type"], row["content"]),
        )
        for row in jobs.to_pylist()
    ]
    assert values(files.load_files_by_format(spark, input_dir)) == sorted(expected)


def test_load_files_selects_reader_by_file_type(spark, tmp_path):
    contents = {
        "json": b'{"page":\n {"size": 2}}',
        "csv": b'id,note\n007,"a ""b""\nc"\n',
        "parquet": SEATS_PARQUET,
    }
    for file_type, content in contents.items():
        (tmp_path / file_type).write_bytes(content)
    rows_by_type = {
        file_type: collect_dicts(
            load_files(spark, str(tmp_path / file_type), file_type)
        )
        for file_type in contents
    }
    assert rows_by_type["json"] == [{"page": {"size": 2}}]
    assert rows_by_type["csv"] == [{"id": "007", "note": 'a "b"\nc'}]
    assert rows_by_type["parquet"] == pq.read_table(BytesIO(SEATS_PARQUET)).to_pylist()
    with pytest.raises(ValueError, match="unsupported file type 'xml'"):
        load_files(spark, str(tmp_path), "xml")


def test_parser_is_selected_by_job_file_type_not_extension(spark, lake, as_if_large):
    contents = {"a.csv": b"x,y\n1,2\n", "b.json": b"x\n1\n2\n"}
    lake = seed_lake(
        lake, raw_objects=[make_raw_object(*file) for file in contents.items()]
    )
    jobs_df = make_df(
        spark, LEDGER_SCHEMA, [job(name, file_type="csv") for name in contents]
    )
    assert values(
        compute_file_shapes(jobs_df, lake.store.objects()), "row_count", "column_count"
    ) == [(1, 2), (2, 1)]


def test_landing_files_older_than_cutoff_are_skipped(lake, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"hall/events/old.json": b"{}", "hall/events/new.csv": b""},
    )
    ingest_folder(lake, landing_dir, [], since=at(1))
    jobs = values(
        lake.ledger.read(), "source_system", "file_type", "created_at", "bytes_size"
    )
    assert jobs == [("hall", "csv", at(1), 0)]


def test_tables_are_derived_from_parquet_schemas_and_created_if_absent(
    spark, lake, tmp_path
):
    typed_table = pa.table(
        {
            "event_id": ["a"],
            "day": [date(2026, 1, 1)],
            "doors": [time(19)],
            "at": [NOON],
            "open": [True],
        }
    )
    contents = {
        "new/1.parquet": to_parquet_bytes(typed_table.slice(0, 0)),
        "new/2.parquet": to_parquet_bytes(
            pa.table({"open": [NOON], "day": [date(2026, 1, 2)]})
        ),
        "new/3.parquet": SEATS_PARQUET[:-1],
        "old/1.parquet": to_parquet_bytes(pa.table({"seats": [1], "open": [False]})),
    }
    lake.publish("exports_old", make_df(spark, "kept int", [(1,)]))
    columns = values(
        create_export_tables(lake, *make_input_tables(spark, tmp_path, contents))
    )
    assert values(files.create_table_columns(spark, str(tmp_path))) == columns
    assert columns == [
        ("new", "at", "TIMESTAMPTZ", False, 1),
        ("new", "day", "DATE", False, 2),
        ("new", "doors", "TIME", False, 1),
        ("new", "event_id", "TEXT", True, 1),
        ("new", "open", "TEXT", False, 2),
        ("old", "open", "BOOLEAN", False, 1),
        ("old", "seats", "TEXT", False, 1),
    ]
    created_table = lake.existing_table("exports_new")
    assert created_table.key == ["event_id"]
    assert created_table.read().dtypes[:2] == [("at", "timestamp"), ("day", "date")]
    assert created_table.read().isEmpty()
    assert values(lake.existing_table("exports_old").read()) == [1]
