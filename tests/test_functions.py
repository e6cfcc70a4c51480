from __future__ import annotations

from datetime import UTC, date, datetime
from uuid import UUID

import pytest
from pyspark.sql.functions import col, lit

from quaybook.functions import naming
from quaybook.functions.casts import parse_text
from quaybook.functions.times import rounded_seconds_between, utc_day
from quaybook.operators.payloads import with_storage_paths, extract_fetch_metadata
from quaybook.schemas import RESPONSE_SCHEMA
from tests.building import NOON, at, digest, make_df, make_response
from tests.comparing import collect_dicts

EIGHT_PM = datetime(2026, 8, 14, 20, tzinfo=UTC)
EXPECTED_PARSED_VALUES = {
    "date": {
        "2026-08-14": date(2026, 8, 14),
        "2028-02-29": date(2028, 2, 29),
        "0001-01-01": date(1, 1, 1),
    },
    "time": {"20:00": "20:00:00", "23:59:59": "23:59:59", "00:00:00": "00:00:00"},
    "timestamp": {
        "2026-08-14T20:00:00Z": EIGHT_PM,
        "2026-08-15T01:30:00+05:30": EIGHT_PM,
        "2026-08-15T19:59:00+23:59": EIGHT_PM,
        "2026-08-14T01:30:00-18:30": EIGHT_PM,
        "2026-08-14T19:00:00.25-01:00": EIGHT_PM.replace(microsecond=250_000),
    },
    "boolean": {"true": True, "FALSE": False, "True": True},
}
MALFORMED_INPUTS = {
    "date": [
        "2026",
        "2026-02-30",
        "2026-8-4",
        " 2026-08-14",
        "2026-08-14\n",
        "2026-08-14T00:00:00Z",
        "0000-01-01",
    ],
    "time": ["24:00", "8:00", "20:60", "20:00:60", "20:00:00.5", "19.30", "20:00 "],
    "timestamp": [
        "2026-08-14T20:00:00",
        "20:00",
        "2026-08-14 20:00:00Z",
        "2026-08-14T20:00:00.1234567Z",
    ],
    "boolean": ["1", "yes", "t", " true"],
}
EXPECTED_SNAKE_CASE_NAMES = {
    "dateTBD": "date_tbd",
    "XMLFeedURL": "xmlfeed_url",
    "_embedded": "embedded",
    " Event -- ID ": "event_id",
    "top10List": "top10_list",
    "caféName": "caf_name",
    "é": "",
    "": "",
}


def apply_column_function(spark, func, inputs, input_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in inputs])
    return {
        row["given"]: row["made"]
        for row in collect_dicts(input_df.withColumn("made", func(col("given"))))
    }


@pytest.mark.parametrize("type_name", EXPECTED_PARSED_VALUES)
def test_parse_text_accepts_only_exact_formats(spark, type_name):
    expected = EXPECTED_PARSED_VALUES[type_name] | dict.fromkeys(
        [*MALFORMED_INPUTS[type_name], "", None]
    )
    assert (
        apply_column_function(spark, lambda text: parse_text(text, type_name), expected)
        == expected
    )


def test_python_and_spark_snake_case_match(spark):
    expected = EXPECTED_SNAKE_CASE_NAMES | {
        name: name for name in EXPECTED_SNAKE_CASE_NAMES.values()
    }
    assert {name: naming.to_snake_case(name) for name in expected} == expected
    assert apply_column_function(spark, naming.snake_case, expected) == expected


def test_half_seconds_round_away_from_zero(spark):
    expected = {
        at(2.5): 3,
        at(2.499999): 2,
        at(-2.5): -3,
        at(-0.4): 0,
        at(3.5): 4,
        None: None,
    }
    assert (
        apply_column_function(
            spark,
            lambda end: rounded_seconds_between(lit(NOON), end),
            expected,
            "timestamp",
        )
        == expected
    )


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        at(12 * 3600 - 1e-6),
        at(12 * 3600),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }


def test_file_name_includes_source_date_and_hash(spark):
    (metadata,) = collect_dicts(
        with_storage_paths(
            extract_fetch_metadata(
                make_df(
                    spark,
                    RESPONSE_SCHEMA,
                    [make_response(1, "é".encode()), make_response(2, None)],
                )
            )
        )
    )
    file_hash = digest("é".encode())
    assert (metadata["content_hash"], metadata["bytes_size"]) == (file_hash, 2)
    assert metadata["batch_id"] == f"hall_events_2026-06-01_{file_hash}.json"
    assert metadata["file_path"] == f"hall/events/raw/{metadata['batch_id']}"


def test_job_ids_are_distinct_uuids(spark):
    job_ids = apply_column_function(
        spark, naming.job_id, [digest(bytes([i])) for i in range(50)]
    ).values()
    assert len({UUID(job_id) for job_id in job_ids}) == 50
    assert {UUID(job_id).version for job_id in job_ids} == {8}


def test_folder_names_are_single_non_hidden_segments_and_round_trip(spark):
    texts = [
        "hall",
        "",
        ".",
        "..",
        "../up",
        "_hidden",
        "a b+c",
        "50%",
        "~",
        "*",
        "k=v",
        "día",
        "a\nb",
    ]
    folder_names = apply_column_function(spark, naming.folder_name, texts)
    assert folder_names["hall"] == "hall"
    assert all(
        name and "/" not in name and name[0] not in "._"
        for name in folder_names.values()
    )
    assert apply_column_function(spark, naming.folder_text, folder_names.values()) == {
        name: text for text, name in folder_names.items()
    }


def test_unknown_layer_raises():
    with pytest.raises(ValueError, match="unknown layer"):
        naming.layer_folder("source_system", "endpoint", "gold")
