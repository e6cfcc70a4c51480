"""Builders for small test rows and files. All content is synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from itertools import product
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaybook.plans.lake import Lake
from quaybook.schemas import LEDGER_SCHEMA, STAGES, STATUSES
from quaybook.sources.tables import TABLE_SCHEMAS

NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)

Fields = dict[str, Any]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Fields | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_files_df(spark: SparkSession, contents: Iterable[bytes]) -> DataFrame:
    """Create a DataFrame of file contents, with each file's index in the `file` column."""
    return make_df(spark, "file int, content binary", enumerate(contents))


def append_input_rows(directory: Path, table: str, rows: Iterable[Fields]) -> str:
    """Append the rows to an input table as a new Parquet part file and return the table path."""
    path = directory / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
    pq.write_table(data, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(path)


def write_landing_files(directory: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a landing directory, with mtimes one second apart starting at `NOON`, and return its path."""
    for seconds, (name, content) in enumerate(files.items()):
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
        os.utime(directory / name, (at(seconds).timestamp(),) * 2)
    return str(directory)


def seed_lake(lake: Lake, **tables: Iterable[Fields]) -> Lake:
    """Return a copy of the lake whose tables are seeded with the given rows."""
    seed_dir = Path(lake.root).with_name("seeds")
    return replace(
        lake,
        seeds={
            name: append_input_rows(seed_dir, name, rows)
            for name, rows in tables.items()
        },
    )


def make_page(*elements: Mapping[str, Any] | str, endpoint: str = "events") -> bytes:
    """Build a JSON response page. `"a:first"` is shorthand for an element with id `a` and name `first`."""
    records = [
        (
            dict(zip(("id", "name"), e.split(":"), strict=False))
            if isinstance(e, str)
            else e
        )
        for e in elements
    ]
    return json.dumps({"_embedded": {endpoint: records}}).encode()


def to_parquet_bytes(table: pa.Table, **options: Any) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def job(
    name: str,
    bronze: str = "completed",
    silver: str = "pending",
    content: bytes | None = None,
    **fields: Any,
) -> Fields:
    content = name.encode() if content is None else content
    return dict.fromkeys(LEDGER_SCHEMA.names) | {
        "ingestion_id": name,
        "source_system": "hall",
        "file_type": "json",
        "source_url": "https://hall.example/events",
        "endpoint": "events",
        "bytes_size": len(content),
        "content_hash": digest(content),
        "batch_id": f"batch_{name}",
        "file_path": f"hall/events/raw/batch_{name}",
        "created_at": at(-3600),
        "bronze_status": bronze,
        "silver_status": silver,
        **fields,
    }


def make_raw_object(
    name: str, content: bytes, content_type: str | None = "application/json"
) -> Fields:
    """Build the raw object row for the named job."""
    return {
        "file_path": job(name)["file_path"],
        "content_type": content_type,
        "stored_at": at(-60),
        "content": content,
    }


def make_response(fetch_id: int, body: bytes | None, **fields: Any) -> Fields:
    return {
        "fetch_id": fetch_id,
        "source_system": "hall",
        "endpoint": "events",
        "file_type": "json",
        "source_url": "https://hall.example/events",
        "fetched_at": at(fetch_id),
        "received_at": at(fetch_id + 1),
        "attempts": 1,
        "body": body,
        **fields,
    }


def make_call(
    call_id: int,
    name: str | None,
    stage: str | None,
    verb: str,
    seconds: float,
    **fields: Any,
) -> Fields:
    timestamps = {"called_at": at(seconds), "received_at": at(seconds)}
    request = {"ingestion_id": name, "stage": stage, "verb": verb, "error_msg": None}
    return {"call_id": call_id, **request, **timestamps, **fields}


def staged(
    row_id: int, event_id: str | None, load_id: int = 1, **fields: Any
) -> Fields:
    return {
        "row_id": row_id,
        "load_id": load_id,
        "staged_at": at(row_id),
        "event_id": event_id,
        **fields,
    }


# One job per bronze/silver status combination, each with fields left over from a previous run.
_PREVIOUS_RUN_FIELDS = {
    "bronze_started_at": at(-2.5),
    "bronze_finished_at": at(-1),
    "bronze_run_duration_seconds": 9,
    "silver_finished_at": at(-7),
    "silver_run_duration_seconds": 4,
    "error_msg": "left over",
}
JOBS_IN_ALL_STATES = [
    job(f"{bronze}-{silver}", bronze, silver, **_PREVIOUS_RUN_FIELDS)
    for bronze, silver in product(STATUSES, repeat=2)
]


def generate_calls(count, seconds):
    """Generate calls with timestamp ties, duplicates, and unknown jobs and verbs. About half target one hot job."""
    rng = random.Random(6)
    names = (
        [row["ingestion_id"] for row in JOBS_IN_ALL_STATES]
        + ["unknown", None]
        + ["failed-pending"] * 18
    )
    verbs = ["start"] * 5 + ["fail", "retry"] * 4 + ["complete", "reset", "START"]
    calls = [
        make_call(
            call_id,
            rng.choice(names),
            rng.choice([*STAGES * 5, "gold", None]),
            rng.choice(verbs),
            rng.randrange(200) * seconds / 200,
            error_msg=rng.choice([None, "", f"error {call_id}"]),
        )
        for call_id in range(count)
    ]
    return calls + rng.sample(calls, count // 10)
