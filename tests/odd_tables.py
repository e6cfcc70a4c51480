"""Generate small versions of all input tables from a few edge-case values to force ties, nulls and key collisions.

All data, including the malformed files, is synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

from pyspark.sql.types import ArrayType, DataType, StructType

from quaybook.schemas import (
    BOOLEAN,
    DATE,
    EVENT_SCHEMA,
    JOB_STATE_SCHEMA,
    API_EVENT_SCHEMA,
    LOADED_PAGE_SCHEMA,
    STATUSES,
    TIMESTAMP,
)
from tests.building import (
    Fields,
    append_input_rows,
    make_call,
    job,
    make_page,
    make_response,
)

MIDNIGHT = datetime(2026, 6, 1, tzinfo=UTC)
DAYS = [date(2026, 7, 31), date(2026, 7, 1), date(1, 1, 1)]
TIMESTAMPS = [
    MIDNIGHT + timedelta(seconds=s)
    for s in (-3e5, -3600.5, -3600, -1e-6, 0, 0.5, 2.5, 900, 900.5, 9e4)
]
IDS = [
    "a",
    "A",
    "a ",
    "",
    "7",
    "true",
    "é",
    chr(0xFFFF),
    "😀",
    *(f"e{i}" for i in range(25)),
]
SOURCES = ["hall", "Hall", "007", "unknown", "", "a/b", "_x y%", "día"]
ENDPOINTS = ["events"] * 6 + ["Events", "venues", "attractions", "exports", "exports"]
VALUES_BY_NAME = {
    "id": IDS,
    "event_id": IDS,
    "venue_id": IDS[:4],
    "attraction_id": IDS[:3],
    "event_url": ["", *IDS],
    "localDate": ["2026-08-14", "2026-02-30", "2026", ""],
    "localTime": ["20:00", "20:00:00", "19.30", "24:00"],
    "dateTime": [
        "2026-08-14T20:00:00Z",
        "2026-08-14T22:00:00.0+02:00",
        "2026-08-14T20:00:00",
    ],
    "status_code": ["cancelled", "Cancelled", ""],
    "error_msg": [
        "",
        " ",
        "HTTP  503 for x9y\nmore",
        "HTTP 404 for 1 ",
        "\nlate",
        "tab\t7\r\n",
        "é1 ٣",
    ],
    "bronze_run_duration_seconds": [-1, 0, 1, 3, 900],
    "silver_run_duration_seconds": [-3, 0, 0, 2, 901],
}
VALUES_BY_TYPE = {BOOLEAN: [True, False], DATE: DAYS, TIMESTAMP: TIMESTAMPS}
CSV_HEADERS = [
    "event_id,eventName",
    "Event ID,dateTBD",
    "local-date,EVENT_ID",
    "event_id,eventId",
    "other,name",
]
CSV_FIELDS = [*IDS, "TRUE", "2026-08-14", '"x,""y""\nz"']


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    endpoint_by_content = {
        _generate_file_content(rng, endpoint): endpoint
        for endpoint in rng.choices(ENDPOINTS, k=260)
    }
    jobs = []
    objects = [
        {"file_path": path, "stored_at": MIDNIGHT, "content": b"a"}
        for path in ("", "a/b/clean/c.csv")
    ]
    for i, (content, endpoint) in enumerate(list(endpoint_by_content.items())[:180]):
        jobs.append(_generate_job(rng, f"job{i}", content, endpoint))
        if rng.random() < 0.85:
            stored_content = rng.choice([content] * 8 + [content[:-1], content.upper()])
            objects.append(
                {
                    "file_path": jobs[-1]["file_path"],
                    "stored_at": rng.choice(TIMESTAMPS),
                    "content": stored_content,
                }
            )
    tables = {
        "feeds": [
            {"feed_id": i, "page_size": 1, **_generate_source_fields(rng, "events")}
            for i in range(-1, 6)
        ],
        "job_ledger": jobs,
        "raw_objects": objects,
        "silver_events": [
            _generate_fields(rng, EVENT_SCHEMA) | {"event_id": event_id}
            for event_id in rng.sample(IDS, 20)
        ],
        "stage_loads": [_generate_load(rng, i) for i in range(-5, 55)],
    }
    tables_with_duplicates = {
        "api_responses": [
            _generate_response(rng, i, endpoint_by_content) for i in range(-50, 150)
        ],
        "event_pages": [_generate_loaded_page(rng, i) for i in range(-10, 60)],
        "staged_events": [_generate_staged_event(rng, i) for i in range(-50, 100)],
        "job_calls": [_generate_call(rng, i) for i in range(-200, 400)],
        "retry_requests": [_generate_retry_request(rng, i, jobs) for i in range(80)],
    }
    for name, rows in tables.items():
        append_input_rows(output_dir, name, rows)
    for name, rows in tables_with_duplicates.items():
        append_input_rows(output_dir, name, rows)
        append_input_rows(output_dir, name, rng.choices(rows, k=len(rows) // 3))


def _generate_fields(rng: Random, schema: StructType, nulls: float = 0.15) -> Fields:
    return {
        field.name: _generate_value(rng, field.name, field.dataType, nulls)
        for field in schema
    }


def _generate_value(
    rng: Random, field_name: str, data_type: DataType, nulls: float
) -> Any:
    if rng.random() < nulls:
        return None
    if isinstance(data_type, StructType):
        return _generate_fields(rng, data_type, nulls)
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, field_name, data_type.elementType, nulls)
            for _ in range(rng.randrange(4))
        ]
    return rng.choice(
        VALUES_BY_NAME.get(field_name)
        or VALUES_BY_TYPE.get(data_type)
        or ["", "x", "two\nlines"]
    )


def _generate_file_content(rng: Random, endpoint: str) -> bytes:
    if endpoint == "exports":
        field_counts = rng.choices([1, 2, 2, 2], k=rng.randrange(4))
        records = [
            ",".join(rng.choices(CSV_FIELDS, k=field_count))
            for field_count in field_counts
        ]
        return (
            rng.choice(["\n", "\r\n"])
            .join([rng.choice(CSV_HEADERS), *records])
            .encode()
        )
    # Populate only the id for many elements so that identical events often appear on multiple pages.
    elements = [
        _generate_fields(rng, API_EVENT_SCHEMA, nulls=rng.choice([0.15, 1, 1]))
        | {"id": rng.choice([*IDS, 7, None])}
        for _ in range(rng.randrange(4))
    ]
    valid_page = json.dumps(
        json.loads(make_page(*elements, endpoint=endpoint.lower()))
        | {"page": rng.random()}
    ).encode()
    return rng.choice(
        [valid_page] * 20
        + [valid_page[:-1], b"[" + valid_page + b"]", b"", b"{}", b"\xff"]
    )


def _generate_source_fields(rng: Random, endpoint: str) -> Fields:
    file_type = rng.choice(
        ["csv" if endpoint == "exports" else "json"] * 8 + ["xml", "a.b"]
    )
    return {
        "source_system": rng.choice(SOURCES),
        "endpoint": endpoint,
        "file_type": file_type,
        "source_url": "u",
    }


def _generate_job(
    rng: Random, ingestion_id: str, content: bytes, endpoint: str
) -> Fields:
    source_fields = _generate_source_fields(rng, endpoint)
    return job(
        ingestion_id,
        content=content,
        **source_fields,
        **_generate_fields(rng, JOB_STATE_SCHEMA),
    ) | {
        "file_path": f"{source_fields['source_system']}/{endpoint}/raw/batch_{ingestion_id}.{source_fields['file_type']}",
        "created_at": rng.choice([None, *TIMESTAMPS[:4]]),
        "bronze_status": rng.choice([*STATUSES, *["completed"] * 4]),
        "silver_status": rng.choice([*STATUSES, "completed", "pending"]),
    }


def _generate_response(
    rng: Random, response_id: int, endpoint_by_content: dict[bytes, str]
) -> Fields:
    body = rng.choice(list(endpoint_by_content)[-120:])
    return make_response(
        response_id,
        rng.choice([body, body, None]),
        **_generate_source_fields(rng, endpoint_by_content[body]),
    ) | {
        "feed_id": rng.choice([None, 99, -1, 0, 1, 2]),
        "fetched_at": rng.choice(TIMESTAMPS),
        "received_at": rng.choice(TIMESTAMPS),
        "attempts": rng.randint(1, 3),
    }


def _generate_loaded_page(rng: Random, page_id: int) -> Fields:
    metadata = {
        "page_id": page_id,
        "feed_id": rng.choice([None, 99, 0, 1, 2]),
        "fetched_at": rng.choice(TIMESTAMPS),
    }
    return _generate_fields(rng, LOADED_PAGE_SCHEMA) | metadata


def _generate_load(rng: Random, load_id: int) -> Fields:
    return {
        "load_id": load_id,
        "target_table": rng.choice(["shows", "Shows", "", "../007"]),
        "write_mode": rng.choice(
            ["append", "upsert"] * 4 + ["replace", "UPSERT", None]
        ),
        "submitted_at": rng.choice(TIMESTAMPS),
    }


def _generate_staged_event(rng: Random, row_id: int) -> Fields:
    metadata = {
        "row_id": row_id,
        "load_id": rng.randrange(60),
        "staged_at": rng.choice(TIMESTAMPS),
    }
    return (
        _generate_fields(rng, EVENT_SCHEMA, nulls=rng.choice([0.1, 0.1, 0.9]))
        | metadata
    )


def _generate_call(rng: Random, call_id: int) -> Fields:
    ingestion_id = rng.choice(
        [None, "unknown", *["job0"] * 10, *(f"job{i}" for i in range(30))]
    )
    stage = rng.choice(["bronze", "silver"] * 4 + ["Silver", None])
    action = rng.choice(["start", "complete", "fail", "retry"] * 4 + ["reset", "START"])
    error_msg = rng.choice([None, "", f"error {call_id}"])
    return make_call(
        call_id,
        ingestion_id,
        stage,
        action,
        0,
        called_at=rng.choice(TIMESTAMPS),
        error_msg=error_msg,
    )


def _generate_retry_request(rng: Random, request_id: int, jobs: list[Fields]) -> Fields:
    return {
        "request_id": request_id,
        "requested_at": MIDNIGHT,
        "batch_id": rng.choice([None, "", " ", *[rng.choice(jobs)["batch_id"]] * 4]),
        "endpoint": rng.choice([None, "", " ", *ENDPOINTS[5:]]),
    }
