"""Tests for pipeline errors, concurrent workers and landing edge cases. The corrupt files and errors are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

from quaybook.plans.datasets import (
    CSV_EXPORTS,
    EVENTS,
    PARQUET_EXPORTS,
    VENUES,
    get_endpoint_datasets,
)
from quaybook.plans.ingest import ingest, ingest_folder
from quaybook.plans.recovery import adopt_stored_files
from quaybook.plans.silver import diagnose_pages, rebuild_silver, run_silver
from quaybook.reports.store import reconcile_store
from quaybook.schemas import RESPONSE_SCHEMA
from quaybook.sources.landing import LandingFolder
from quaybook.storage.commits import CommitLog
from quaybook.storage.raw_store import RawStore
from quaybook.streaming.ingest import start_folder_ingest
from tests.building import (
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
from tests.comparing import find_plan_nodes, values
from tests.test_runs import collect_events, run_with_crash_at_each_commit


def seed_lake_with_files(lake, contents, **job_fields):
    jobs = [
        job(name, content=content, **job_fields) for name, content in contents.items()
    ]
    return seed_lake(
        lake,
        job_ledger=jobs,
        raw_objects=[make_raw_object(*file) for file in contents.items()],
    )


@pytest.mark.parametrize("stamped_names", [False, True])
def test_files_with_same_numeric_suffix_do_not_collide(lake, tmp_path, stamped_names):
    files = {
        "hall/events/20260601_1.json": make_page("a:hall"),
        "pier/events/20260602_1.json": make_page("b:pier"),
    }
    ingest_folder(
        lake,
        write_landing_files(tmp_path / "landing", files),
        stamped_names=stamped_names,
    )
    assert collect_events(lake) == [("a", "hall"), ("b", "pier")]
    assert values(
        reconcile_store(lake.ledger.read(), lake.store.objects()), "finding"
    ) == ["ok", "ok"]
    assert {
        created_at.year for created_at in values(lake.ledger.read(), "created_at")
    } == {1970 if stamped_names else 2026}


@pytest.mark.parametrize("follow", [False, True])
def test_empty_files_are_registered_and_skipped_paths_are_reported(
    spark, lake, tmp_path, follow
):
    skipped_files = {
        "hall/_partial/b.json": b"1",
        "hall/events/.c.json": b"2",
        "hall/stray.json": b"3",
    }
    eligible_files = {
        "hall/events/a.json": make_page("a"),
        "hall/events/empty.json": b"",
    }
    landing_dir = write_landing_files(
        tmp_path / "_landing", eligible_files | skipped_files
    )
    if follow:
        for _ in range(2):
            start_folder_ingest(
                lake, LandingFolder(spark, landing_dir)
            ).awaitTermination()
    else:
        ingest_folder(lake, landing_dir)
    assert values(lake.ledger.read(), "bytes_size", "silver_status") == [
        (0, "failed"),
        (len(make_page("a")), "completed"),
    ]
    assert values(
        spark.read.parquet(f"{lake.root}/reports/skipped_landing_paths"),
        "path",
        "skipped",
    ) == [
        (f"{landing_dir}/hall/_partial", "hidden"),
        (f"{landing_dir}/hall/events/.c.json", "hidden"),
        (f"{landing_dir}/hall/stray.json", "outside_layout"),
    ]


def test_rebuild_loses_no_rows_when_concurrent_worker_runs_between_commits(
    spark, lake, monkeypatch
):
    lake = seed_lake_with_files(
        lake, {"old": make_page("a:rebuilt")}, silver="completed"
    )
    concurrent_lake = replace(lake, worker="rival")
    original_commit = CommitLog.try_commit
    concurrent_ids = []

    def commit_then_ingest(log, version, manifest):
        monkeypatch.setattr(CommitLog, "try_commit", original_commit)
        committed = original_commit(log, version, manifest)
        if version > 1:
            concurrent_ids.append(f"rival{len(concurrent_ids)}")
            ingest(
                concurrent_lake,
                make_df(
                    spark,
                    RESPONSE_SCHEMA,
                    [make_response(1, make_page(concurrent_ids[-1]))],
                ),
            )
        monkeypatch.setattr(CommitLog, "try_commit", commit_then_ingest)
        return committed

    monkeypatch.setattr(CommitLog, "try_commit", commit_then_ingest)
    rebuild_silver(lake)
    assert len(concurrent_ids) == 3
    assert collect_events(lake) == [
        ("a", "rebuilt"),
        *((event_id, None) for event_id in concurrent_ids),
    ]
    assert values(lake.ledger.read(), "silver_status") == ["completed"] * 4


def test_rebuilding_one_dataset_preserves_rows_from_other_datasets(spark, lake):
    export_response = make_response(
        2, b"event_id\nb\n", endpoint="exports", file_type="csv"
    )
    ingest(
        lake,
        make_df(
            spark, RESPONSE_SCHEMA, [make_response(1, make_page("a")), export_response]
        ),
        [EVENTS, CSV_EXPORTS],
    )
    modified_dataset = replace(
        CSV_EXPORTS,
        parse=lambda files_df: CSV_EXPORTS.parse(files_df).withColumn(
            "event_id", lit("c")
        ),
    )
    rebuild_silver(lake, [modified_dataset])
    assert collect_events(lake) == [("a", None), ("c", None)]


def test_large_rebuild_does_not_shuffle_file_content(
    spark, lake, as_if_large, written_plans
):
    for event_ids in ("abc", "def"):
        ingest(
            lake,
            make_df(
                spark,
                RESPONSE_SCHEMA,
                [
                    make_response(ord(event_id), make_page(event_id))
                    for event_id in event_ids
                ],
            ),
            [],
        )
    written_plans.clear()
    rebuild_silver(lake)
    exchange_and_sort_nodes = [
        node
        for name in ("Exchange", "Sort")
        for node in find_plan_nodes(written_plans, name)
    ]
    assert exchange_and_sort_nodes
    assert not [node for node in exchange_and_sort_nodes if "content#" in node]
    assert len(collect_events(lake)) == 6


def test_raw_store_error_does_not_block_new_files_or_silver(spark, lake, monkeypatch):
    jobs = [job("held", "failed"), job("lost", "failed", content=make_page("b"))]
    lake = seed_lake(
        lake, job_ledger=jobs, raw_objects=[make_raw_object("held", make_page("a"))]
    )
    original_put = RawStore.put

    def fail_once(*_):
        monkeypatch.setattr(RawStore, "put", original_put)
        raise OSError("disk busy")

    monkeypatch.setattr(RawStore, "put", fail_once)
    with pytest.raises(OSError, match="disk busy"):
        ingest(
            lake,
            make_df(
                spark,
                RESPONSE_SCHEMA,
                [make_response(1, make_page("b")), make_response(2, make_page("c"))],
            ),
        )
    assert collect_events(lake) == [("a", None), ("c", None)]
    incomplete_jobs = values(
        lake.ledger.read().filter("silver_status <> 'completed'"),
        "ingestion_id",
        "error_msg",
    )
    assert incomplete_jobs == [
        ("lost", "the raw store could not be written: disk busy")
    ]


def test_silver_error_fails_only_affected_jobs_and_records_message(spark, lake):
    def parse_with_error(files_df):
        return EVENTS.parse(files_df).withColumn(
            "locale", raise_error("the transform broke").cast("string")
        )

    venues_response = make_response(
        2, make_page("v", endpoint="venues"), endpoint="venues"
    )
    with pytest.raises(Exception, match="the transform broke"):
        ingest(
            lake,
            make_df(
                spark,
                RESPONSE_SCHEMA,
                [make_response(1, make_page("a")), venues_response],
            ),
            [replace(EVENTS, parse=parse_with_error), VENUES],
        )
    (_, status, message), venues_job = values(
        lake.ledger.read(), "endpoint", "silver_status", "error_msg"
    )
    assert status == "failed"
    assert "the transform broke" in message
    assert venues_job == ("venues", "completed", None)


def test_error_messages_are_distinct_per_cause_and_match_between_silver_and_diagnosis(
    lake,
):
    contents = {
        "empty_file": b"",
        "malformed_json": b" \n" + make_page("a")[:-1],
        "no_events": b"{}",
        "not_an_object": b"\xef\xbb\xbf" + make_page("a"),
        "not_utf8": b'{"caf\xe9": 1}',
        "null_key": make_page({"id": 1.5}),
    }
    lake = seed_lake_with_files(lake, {**contents, "good": make_page("a")})
    diagnosis_lake = replace(lake, root=f"{lake.root}-examined")
    assert values(
        diagnose_pages(diagnosis_lake, "events"), "ingestion_id", "cause"
    ) == [(cause, cause) for cause in contents]
    assert values(
        diagnosis_lake.ledger.read().filter("silver_status <> 'failed'"),
        "silver_status",
    ) == ["pending"]
    run_silver(lake)
    messages = values(lake.ledger.read(), "ingestion_id", "error_msg")
    assert messages == values(diagnosis_lake.ledger.read(), "ingestion_id", "error_msg")
    assert len({message for _, message in messages}) == len(messages)


def test_failed_exports_report_failure_cause(lake):
    contents = {"empty_file": b"", "not_utf8": b"caf\xe9\n", "unreadable": b'"a'}
    processed_jobs_df = run_silver(
        seed_lake_with_files(lake, contents, endpoint="exports", file_type="csv"),
        get_endpoint_datasets("exports"),
    )
    assert [
        message.partition(":")[0] for message in values(processed_jobs_df, "error_msg")
    ] == list(contents)


def test_parquet_export_times_are_parsed_leniently(lake, caplog):
    contents = {
        "text": to_parquet_bytes(
            pa.table({"event_id": ["a", "b"], "local_time": ["19:30", "soon"]})
        ),
        "typed": to_parquet_bytes(
            pa.table(
                {
                    "event_id": ["c"],
                    "local_time": [time(20, 15, 7, 999)],
                    "locale": ["de"],
                }
            )
        ),
    }
    lake = seed_lake_with_files(lake, contents, endpoint="exports", file_type="parquet")
    run_silver(lake, [PARQUET_EXPORTS])
    assert values(EVENTS.rows(lake), "event_id", "local_time") == [
        ("a", "19:30:00"),
        ("b", None),
        ("c", "20:15:07"),
    ]
    assert "locale (1)" in caplog.text


def test_adopted_files_load_to_silver_after_crash_at_any_commit(lake):
    path = f"hall/events/raw/hall_events_2026-06-01_{digest(make_page('a'))}.json"
    lake = seed_lake(
        lake,
        raw_objects=[
            {"file_path": path, "stored_at": at(0), "content": make_page("a")}
        ],
    )
    for recovered_lake in run_with_crash_at_each_commit(lake, adopt_stored_files):
        run_silver(recovered_lake)
        assert collect_events(recovered_lake) == [("a", None)]
