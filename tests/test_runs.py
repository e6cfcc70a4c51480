"""End-to-end tests of pipeline output, idempotency and crash recovery. Corrupt files are synthetic."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from io import BytesIO
from shutil import copytree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from quaybook.plans import backfill as backfills
from quaybook.plans.bronze import MISSING_CONTENT_MESSAGE, run_bronze
from quaybook.plans.datasets import (
    CSV_EXPORTS,
    EVENTS,
    STRICT_EVENTS,
    VENUES,
    get_endpoint_datasets,
)
from quaybook.plans.ingest import ingest, ingest_folder
from quaybook.plans.recovery import (
    RetryRejectedError,
    adopt_stored_files,
    repair_store,
    restart,
    retry_bronze,
    retry_in_order,
    retry_silver,
)
from quaybook.plans.silver import rebuild_silver, run_silver, validate_pages
from quaybook.queries import runs
from quaybook.reports.ledger import find_rule_violations
from quaybook.reports.store import reconcile_store
from quaybook.schemas import EVENT_COLUMNS, RESPONSE_SCHEMA
from quaybook.storage.commits import CommitLog
from quaybook.storage.raw_store import RawStore
from tests.building import (
    SimulatedCrash,
    at,
    write_landing_files,
    digest,
    make_df,
    job,
    make_page,
    to_parquet_bytes,
    make_response,
    seed_lake,
    make_raw_object,
)
from tests.comparing import data_dir, collect_dicts, run_sql, values

STATUS_COLUMNS = ("ingestion_id", "bronze_status", "silver_status")
SECONDS_PER_WEEK = 7 * 24 * 3600


def collect_events(lake):
    return values(EVENTS.rows(lake), "event_id", "event_name")


def run_with_crash_at_each_commit(lake, run_pipeline):
    """Simulate crashes by rerunning on lake copies taken before each commit. Return the copies and the original."""
    original_try_commit = CommitLog.try_commit
    lake_copies = []

    def copy_then_commit(log, version, manifest):
        if version > 1:
            lake_copies.append(
                replace(
                    lake,
                    root=str(copytree(lake.root, f"{lake.root}-{len(lake_copies)}")),
                )
            )
        return original_try_commit(log, version, manifest)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CommitLog, "try_commit", copy_then_commit)
        run_pipeline(lake)
    with ThreadPoolExecutor() as pool:
        list(pool.map(run_pipeline, lake_copies))
    return [*lake_copies, lake]


def test_ingest_folder_is_idempotent(lake, tmp_path, caplog):
    landing_files = {
        "hall/events/1_1.json": make_page("a:old", "b:first", "b:second"),
        "hall/events/2026/06/2_2.json": make_page("a:new"),
        "pier/events/3_3.json": make_page("a:old", "b:first", "b:second"),
        "pier/events/empty.json": b"",
        "pier/venues/list.json": make_page("v:Pier", endpoint="venues"),
        "pier/exports/all.csv": b"Event ID,eventName\nc,exported\n",
        "pier/events/.uploading.json": make_page("hidden"),
        "stray.json": make_page("stray"),
    }
    ingest_folder(
        lake,
        write_landing_files(tmp_path / "landing", landing_files),
        [EVENTS, VENUES, CSV_EXPORTS],
    )
    assert collect_events(lake) == [("a", "new"), ("b", "second"), ("c", "exported")]
    assert values(VENUES.rows(lake), "entity_id", "entity_name") == [("v", "Pier")]
    assert values(lake.ledger.read(), "silver_status") == ["completed"] * 4 + ["failed"]
    assert (
        values(reconcile_store(lake.ledger.read(), lake.store.objects()), "finding")
        == ["ok"] * 5
    )
    assert find_rule_violations(lake.ledger.read()).isEmpty()
    assert "venue_id (1)" in caplog.text

    tables = (lake.ledger.table, lake.store.table, EVENTS.table(lake))
    snapshots_before = [table.snapshot() for table in tables]
    ingest_folder(lake, str(tmp_path / "landing"))
    assert [table.snapshot() for table in tables] == snapshots_before


def test_ingest_recovers_from_crash_before_any_commit(spark, lake):
    lost_page = make_page("a:relanded")
    refetched_page = make_page("b:requeued")
    lake = seed_lake(
        lake,
        job_ledger=[
            job("lost", "failed", content=lost_page),
            job("refetched", silver="failed", content=refetched_page),
        ],
        raw_objects=[
            make_raw_object("lost", lost_page[:9]),
            make_raw_object("refetched", refetched_page),
        ],
        silver_events=[{"event_id": "b", "event_name": "old"}, {"event_id": "z"}],
    )
    bodies = [lost_page, refetched_page, make_page("c:new"), make_page("c:new"), None]
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [make_response(i, body) for i, body in enumerate(bodies)] * 2,
    )
    lakes = run_with_crash_at_each_commit(lake, lambda lake: ingest(lake, responses_df))
    assert len(lakes) > 8
    for result_lake in lakes:
        assert collect_events(result_lake) == [
            ("a", "relanded"),
            ("b", "requeued"),
            ("c", "new"),
            ("z", None),
        ]
        assert (
            values(result_lake.ledger.read(), *STATUS_COLUMNS[1:])
            == [("completed", "completed")] * 3
        )
        assert result_lake.store.paths().count() == 4


def test_restart_recovers_from_crash_before_any_commit(lake):
    jobs = [
        job("a", "completed", "processing"),
        job("b", "processing", "failed"),
        job("c", "pending", "failed"),
        job("d", "pending", "pending"),
    ]
    lake = seed_lake(
        lake,
        job_ledger=jobs,
        raw_objects=[make_raw_object(name, make_page(name)) for name in "abc"],
    )
    for result_lake in run_with_crash_at_each_commit(lake, restart):
        assert collect_events(result_lake) == [("a", None), ("b", None)]
        assert values(result_lake.ledger.read(), *STATUS_COLUMNS) == [
            ("a", "completed", "completed"),
            ("b", "completed", "completed"),
            ("c", "completed", "failed"),
            ("d", "failed", "pending"),
        ]


def test_store_write_error_fails_registered_jobs(spark, lake, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full\nsecond line")

    monkeypatch.setattr(RawStore, "put", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        run_bronze(
            lake, make_df(spark, RESPONSE_SCHEMA, [make_response(1, make_page("a"))])
        )
    expected_message = "the raw store could not be written: disk full"
    assert values(lake.ledger.read(), "bronze_status", "error_msg") == [
        ("failed", expected_message)
    ]


def test_bronze_retry_corrects_content_type_and_updates_timings(lake):
    failure_fields = {
        "error_msg": "timeout",
        "bronze_finished_at": at(-5),
        "bronze_run_duration_seconds": 77,
    }
    jobs = [
        job("a", "failed", **failure_fields),
        job("b", "failed", **failure_fields),
        job("c", "failed", endpoint="venues", **failure_fields),
    ]
    lake = seed_lake(
        lake,
        job_ledger=jobs,
        raw_objects=[make_raw_object("a", b"", content_type="json")],
    )
    retry_bronze(lake, "events")
    columns = (
        "ingestion_id",
        "bronze_status",
        "bronze_started_at",
        "bronze_run_duration_seconds",
        "error_msg",
    )
    assert values(lake.ledger.read(), *columns) == [
        ("a", "completed", at(0), 2, None),
        ("b", "failed", at(0), None, MISSING_CONTENT_MESSAGE),
        ("c", "failed", None, 77, "timeout"),
    ]
    assert values(lake.store.objects(), "content_type", "content") == [
        ("application/json", b"")
    ]


def test_silver_retry_prefers_batch_id_over_endpoint(lake):
    lake = seed_lake(
        lake,
        job_ledger=[
            job("a", silver="failed"),
            job("v", silver="failed", endpoint="venues"),
        ],
        raw_objects=[
            make_raw_object("a", make_page("a")),
            make_raw_object("v", make_page("v", endpoint="venues")),
        ],
    )
    assert values(retry_silver(lake, "batch_v", "events").requeued, "ingestion_id") == [
        "v"
    ]
    assert values(lake.ledger.read(), "ingestion_id", "silver_status") == [
        ("a", "failed"),
        ("v", "completed"),
    ]
    assert values(VENUES.rows(lake), "entity_id") == ["v"]
    assert retry_silver(lake, endpoint="venues").silver.isEmpty()
    for request in ({"batch_id": "batch_v"}, {"batch_id": "", "endpoint": ""}):
        with pytest.raises(RetryRejectedError):
            retry_silver(lake, **request)


def test_validation_fails_invalid_pages_and_leaves_valid_pages_pending(lake):
    objects = [
        make_raw_object("good", make_page("a")),
        make_raw_object("keyless", make_page("a", {})),
    ]
    lake = seed_lake(
        lake, job_ledger=[job("good"), job("keyless"), job("lost")], raw_objects=objects
    )
    validate_pages(lake, "Events")
    assert values(lake.ledger.read(), "ingestion_id", "silver_status", "error_msg") == [
        ("good", "pending", None),
        ("keyless", "failed", "null_key: a record has no id"),
        ("lost", "failed", "missing_object: the raw store has no object at this path"),
    ]


def test_rebuild_replaces_table_atomically(lake, stop_after):
    lake = seed_lake(
        lake,
        job_ledger=[job("a", silver="completed")],
        raw_objects=[make_raw_object("a", make_page("a:rebuilt"))],
        silver_events=[{"event_id": "stale"}],
    )
    assert (
        lake.ledger.read().count(),
        lake.store.paths().count(),
        EVENTS.rows(lake).count(),
    ) == (1, 1, 1)
    stop_after(1)
    with pytest.raises(SimulatedCrash):
        rebuild_silver(lake)
    assert collect_events(lake) == [("stale", None)]
    stop_after(-1)
    rebuild_silver(lake)
    assert collect_events(lake) == [("a", "rebuilt")]


def test_datasets_that_share_a_table_are_merged_in_job_order(lake):
    export_job = job(
        "export", silver="failed", endpoint="exports", file_type="csv", created_at=at(1)
    )
    lake = seed_lake(
        lake,
        job_ledger=[
            job("before", created_at=None),
            export_job,
            job("after", created_at=at(2)),
        ],
        raw_objects=[
            make_raw_object("before", make_page("a:before", "b:before")),
            make_raw_object("export", b"event_id,event_name\nb,export\nc,export\n"),
            make_raw_object("after", make_page("c:after")),
        ],
    )
    rebuild_silver(lake, [EVENTS, CSV_EXPORTS])
    assert collect_events(lake) == [("a", "before"), ("b", "export"), ("c", "after")]


def test_interrupted_backfill_resumes_from_incomplete_week(spark, lake, monkeypatch):
    first_week = [
        make_response(1, make_page("a", "b")),
        make_response(2, None),
        make_response(2, None),
    ]
    bodies = [make_page("a", "b"), make_page("b", "c"), b"{"]
    second_week = [
        make_response(i, body, fetched_at=at(SECONDS_PER_WEEK))
        for i, body in enumerate(bodies, start=3)
    ]
    responses_df = make_df(spark, RESPONSE_SCHEMA, first_week + second_week)
    min_fetch_ids = []

    def ingest_then_crash_once(lake, week_df, **options):
        ingest(lake, week_df, **options)
        min_fetch_ids.append(min(values(week_df, "fetch_id")))
        if min_fetch_ids == [1, 3]:
            raise SimulatedCrash

    monkeypatch.setattr(backfills, "ingest", ingest_then_crash_once)
    with pytest.raises(SimulatedCrash):
        backfills.backfill(lake, responses_df)
    assert values(backfills.backfill(lake, responses_df)) == [
        (date(2026, 6, 1), 2, 1, 1, 0, 1, 0, 2, 0, 2),
        (date(2026, 6, 8), 3, 0, 2, 1, 1, 1, 1, 1, 3),
    ]
    assert min_fetch_ids == [1, 3, 3]


def test_canonical_ingest_deduplicates_json_regardless_of_whitespace(spark, lake):
    spaced_json = make_page("é:x")
    reordered_json = make_page({"name": "x", "id": "é"})
    minified_json = json.dumps(
        json.loads(spaced_json), separators=(",", ":"), ensure_ascii=False
    ).encode()
    responses = [
        make_response(i, body)
        for i, body in enumerate(
            [minified_json, spaced_json + b"\n", reordered_json, b"", None]
        )
    ]
    responses += [make_response(7, b"{ "), make_response(8, b"[1,2]", file_type="csv")]
    ingest(lake, make_df(spark, RESPONSE_SCHEMA, responses * 2), canonical=True)
    assert values(lake.store.objects(), "content") == sorted(
        [spaced_json, reordered_json, b"", b"{ ", b"[1,2]"]
    )
    assert (
        values(reconcile_store(lake.ledger.read(), lake.store.objects()), "finding")
        == ["ok"] * 5
    )
    assert collect_events(lake) == [("é", "x")]


def test_canonical_ingest_matches_python_reference(spark):
    input_dir, expected = data_dir("sf0.01"), {}
    for row in run_sql(
        "FROM api_responses WHERE body IS NOT NULL ORDER BY fetched_at, fetch_id",
        input_dir,
    ).to_pylist():
        try:
            body = (
                json.dumps(json.loads(row["body"].decode())).encode()
                if row["file_type"] == "json"
                else row["body"]
            )
        except ValueError:
            body = row["body"]
        file_name = (
            "{source_system}_{endpoint}_{fetched_at:%Y-%m-%d}_{0}.{file_type}".format(
                digest(body), **row
            )
        )
        expected.setdefault(body, (digest(body), len(body), file_name, "completed"))
    assert values(
        runs.canonical_ingest_run(spark, input_dir).drop("silver_status")
    ) == sorted(expected.values())


def test_strict_run_requires_each_structure_in_at_least_one_event_per_page(lake):
    partial_event = {
        "id": "a",
        "_embedded": {"venues": [], "attractions": []},
        "dates": {"start": {}, "status": {}},
    }
    contents = {
        "complete": make_page(
            partial_event, {"id": "b", "promoter": {}, "classifications": []}
        ),
        "empty": make_page(),
        "keyless": make_page({}),
        "mistyped": make_page(
            partial_event, {"id": "c", "promoter": "none", "classifications": []}
        ),
    }
    lake = seed_lake(
        lake,
        job_ledger=map(job, contents),
        raw_objects=[make_raw_object(*file) for file in contents.items()],
    )
    assert values(
        run_silver(lake, [STRICT_EVENTS]), "ingestion_id", "reason", "row_count"
    ) == [
        ("complete", None, 2),
        ("empty", "missing_structure", None),
        ("keyless", "null_key", None),
        ("mistyped", "missing_structure", None),
    ]
    assert collect_events(lake) == [("a", None), ("b", None)]


def test_exports_are_read_by_file_type_and_merged_in_job_order(lake):
    valid_parquet = to_parquet_bytes(
        pa.table({"event_name": ["first", "second", None], "event_id": ["a", "a", "b"]})
    )
    contents = {
        "1.csv": b"event_id,event_name\na,csv\nb,csv\nc,csv\n",
        "2.parquet": valid_parquet,
        "3.parquet": to_parquet_bytes(pa.table({"event_id": ["c", None]})),
        "4.parquet": to_parquet_bytes(pa.table({"event_id": [7]})),
        "5.parquet": to_parquet_bytes(pa.table({"seats": pa.array([], pa.int64())})),
        "6.parquet": valid_parquet[:-3],
        "7.xml": b"<events/>",
    }
    jobs = [
        job(name, endpoint="exports", file_type=name[2:], created_at=at(int(name[0])))
        for name in contents
    ]
    lake = seed_lake(
        lake,
        job_ledger=jobs,
        raw_objects=[make_raw_object(*file) for file in contents.items()],
    )
    assert values(
        run_silver(lake, get_endpoint_datasets("exports")),
        "ingestion_id",
        "reason",
        "row_count",
    ) == [
        ("1.csv", None, 3),
        ("2.parquet", None, 3),
        ("3.parquet", "null_key", None),
        ("4.parquet", "null_key", None),
        ("5.parquet", None, 0),
        ("6.parquet", "unreadable", None),
    ]
    assert collect_events(lake) == [("a", "second"), ("b", None), ("c", "csv")]


def test_parquet_exports_match_sequential_upserts(spark):
    input_dir = data_dir("sf0.1")
    events_by_id = {
        row["event_id"]: row
        for row in run_sql("FROM silver_events", input_dir).to_pylist()
    }
    events_before = dict(events_by_id)
    pending_exports_sql = """
        SELECT content FROM job_ledger JOIN raw_objects USING (file_path)
        WHERE (endpoint, file_type, bronze_status, silver_status) = ('exports', 'parquet', 'completed', 'pending')
        ORDER BY created_at NULLS FIRST, content_hash"""
    for content in run_sql(pending_exports_sql, input_dir)["content"].to_pylist():
        try:
            records = pq.read_table(BytesIO(content)).to_pylist()
        except (ValueError, OSError):
            continue
        if all(record.get("event_id") is not None for record in records):
            events_by_id |= {record["event_id"]: record for record in records}
    assert events_by_id != events_before
    expected = [
        tuple(map(events_by_id[event_id].get, EVENT_COLUMNS))
        for event_id in sorted(events_by_id)
    ]
    assert values(runs.parquet_exports_run(spark, input_dir)) == expected


def test_ordered_retry_avoids_stale_overwrites_despite_crash_before_any_commit(lake):
    files = [
        ("earlier", "completed", make_page("a:earlier", "z:earlier")),
        ("failed", "failed", make_page("a:old", "new:added")),
        ("later", "completed", make_page("a:newest", "b:old")),
        ("latest", "completed", make_page("b:newest")),
        ("unrelated", "completed", make_page("z:on the page")),
    ]
    lake = seed_lake(
        lake,
        job_ledger=[
            job(name, silver=status, created_at=at(i))
            for i, (name, status, _) in enumerate(files)
        ],
        raw_objects=[make_raw_object(name, content) for name, _, content in files],
        silver_events=[
            {"event_id": event_id, "event_name": "newest"} for event_id in "abz"
        ],
    )
    for result_lake in run_with_crash_at_each_commit(lake, retry_in_order):
        assert collect_events(result_lake) == [
            ("a", "newest"),
            ("b", "newest"),
            ("new", "added"),
            ("z", "newest"),
        ]
        assert values(result_lake.ledger.read(), "silver_status") == ["completed"] * 5


def test_repair_restores_objects_from_responses_despite_crash_before_any_commit(
    spark, lake
):
    contents = {
        name: make_page(name) for name in ("altered", "cut", "gone", "lost", "sound")
    }
    lake = seed_lake(
        lake,
        job_ledger=[
            job(name, silver="failed", content=content)
            for name, content in contents.items()
        ],
        raw_objects=[
            make_raw_object("altered", make_page("ALTERED")),
            make_raw_object("cut", b"{"),
            make_raw_object("sound", make_page("sound")),
        ],
    )
    bodies = [content for name, content in contents.items() if name != "gone"]
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [make_response(i, body) for i, body in enumerate(bodies * 2)],
    )
    for result_lake in run_with_crash_at_each_commit(
        lake, lambda lake: repair_store(lake, responses_df)
    ):
        assert values(result_lake.store.objects(), "content") == sorted(bodies)
        assert values(
            result_lake.ledger.read().filter("silver_status = 'failed'"), "ingestion_id"
        ) == ["gone", "sound"]
    assert values(
        spark.read.parquet(f"{lake.root}/reports/unrepaired_files"), "ingestion_id"
    ) == ["gone"]


def test_rebuilds_missing_ledger_from_raw_store(spark, lake, tmp_path):
    bodies = [make_page("a:old", "b"), make_page("a:new"), b""]
    responses = [
        make_response(i, body, source_system="town_hall")
        for i, body in enumerate(bodies)
    ]
    responses[0]["fetched_at"] = at(-SECONDS_PER_WEEK)
    ingest(lake, make_df(spark, RESPONSE_SCHEMA, responses))
    objects = collect_dicts(lake.store.objects())
    misnamed_object = {
        **objects[0],
        "file_path": f"hall/events/raw/hall_events_2026-06-01_{digest(b'other')}.json",
    }
    restored_lake = replace(lake, root=str(tmp_path / "restored"))
    restored_lake = seed_lake(
        restored_lake,
        raw_objects=[
            *objects,
            misnamed_object,
            make_raw_object("stray", make_page("c")),
        ],
    )

    assert adopt_stored_files(restored_lake).count() == 3
    run_silver(restored_lake)
    columns = (
        *STATUS_COLUMNS,
        "source_system",
        "endpoint",
        "file_type",
        "bytes_size",
        "batch_id",
        "file_path",
    )
    assert values(restored_lake.ledger.read(), *columns) == values(
        lake.ledger.read(), *columns
    )
    assert (
        collect_events(restored_lake)
        == collect_events(lake)
        == [("a", "new"), ("b", None)]
    )
    assert adopt_stored_files(restored_lake).isEmpty()


def test_ingest_tolerates_tasks_failing_after_emitting_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [make_response(i, make_page(f"{i % 3}:{i % 6}")) for i in range(12)],
    )
    ingest(
        lake, responses_df.coalesce(2).mapInArrow(fail_first_attempt, RESPONSE_SCHEMA)
    )
    assert collect_events(lake) == [("0", "3"), ("1", "4"), ("2", "5")]
    assert (
        values(lake.ledger.read(), *STATUS_COLUMNS[1:])
        == [("completed", "completed")] * 6
    )
    assert lake.store.paths().count() == 6
