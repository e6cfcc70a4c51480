"""Test reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from quaybook.queries import events, files, monitoring
from quaybook.sources.tables import TABLE_SCHEMAS
from tests.building import (
    NOON,
    append_input_rows,
    at,
    job,
    make_page,
    make_response,
    make_raw_object,
)
from tests.comparing import values

SECONDS_PER_DAY = 24 * 3600
MIDNIGHT_OFFSET_SECONDS = SECONDS_PER_DAY // 2


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, with all other tables empty."""

    def run_query(query, **tables):
        for name in TABLE_SCHEMAS:
            append_input_rows(tmp_path, name, tables.get(name, []))
        return query(spark, str(tmp_path))

    return run_query


def make_ledger_and_objects(*pages):
    """Build ledger and raw store rows from (name, silver status, content) tuples."""
    jobs = [
        job(name, silver=status, created_at=at(i))
        for i, (name, status, _) in enumerate(pages)
    ]
    return {
        "job_ledger": jobs,
        "raw_objects": [
            make_raw_object(name, content) for name, _, content in pages if content
        ],
    }


def test_backlog_includes_days_without_activity(run):
    jobs = [
        job(
            "a",
            silver="completed",
            bronze_finished_at=at(0),
            silver_finished_at=at(2 * SECONDS_PER_DAY),
        ),
        job(
            "bb",
            silver="failed",
            bronze_finished_at=at(0),
            silver_finished_at=at(9 * SECONDS_PER_DAY),
        ),
        job(
            "backwards",
            silver="completed",
            bronze_finished_at=at(0),
            silver_finished_at=at(-SECONDS_PER_DAY),
        ),
        job("unlanded", "failed", bronze_finished_at=at(0)),
    ]
    assert values(run(monitoring.daily_backlog, job_ledger=jobs)) == [
        ("events", date(2026, 6, 1), 3, 1, 2, 3),
        ("events", date(2026, 6, 2), 0, 0, 2, 3),
        ("events", date(2026, 6, 3), 0, 1, 1, 2),
    ]


def test_peak_concurrency_includes_overnight_runs_and_excludes_just_finished_runs(run):
    intervals = [
        (0, MIDNIGHT_OFFSET_SECONDS + 9),
        (1, 2),
        (2, 3),
        (MIDNIGHT_OFFSET_SECONDS + 5, MIDNIGHT_OFFSET_SECONDS + 6),
        (MIDNIGHT_OFFSET_SECONDS + 5, MIDNIGHT_OFFSET_SECONDS + 7),
        (8, 8),
    ]
    jobs = [
        job(
            str(interval),
            bronze_started_at=at(interval[0]),
            bronze_finished_at=at(interval[1]),
        )
        for interval in intervals
    ]
    assert values(run(monitoring.peak_parallel_jobs, job_ledger=jobs)) == [
        ("bronze", date(2026, 6, 1), 3, 2, at(1)),
        ("bronze", date(2026, 6, 2), 2, 3, at(MIDNIGHT_OFFSET_SECONDS + 5)),
    ]


def test_groups_errors_that_differ_only_in_numbers(run):
    jobs = [
        job("a", silver="failed", error_msg=" row 7  of f3a.json\nstack"),
        job("b", silver="failed", error_msg="row 12 of 9.json", source_system="pier"),
        job("c", "failed", "failed"),
        job("d", error_msg="left over"),
    ]
    result_df = run(monitoring.error_patterns, job_ledger=jobs)
    assert values(
        result_df, "stage", "error_pattern", "jobs", "sources", "example_batch_id"
    ) == [
        ("bronze", "", 1, 1, "batch_c"),
        ("silver", "row # of #.json", 2, 2, "batch_a"),
    ]


def test_durations_have_exact_quantiles(run):
    jobs = [
        job(f"{n:3}", bronze_finished_at=NOON, bronze_run_duration_seconds=n)
        for n in (-1, 0, 1, 2, 21)
    ]
    result_df = run(monitoring.stage_duration_report, job_ledger=jobs)
    assert values(result_df) == [
        ("bronze", "hall", date(2026, 6, 1), 4, 24, 21, 1, 21, 0.5)
    ]


def test_outage_ends_on_any_non_null_body(run):
    responses = [
        make_response(n, body, attempts=3, feed_id=n)
        for n, body in enumerate([None, None, b"", None])
    ]
    assert values(run(monitoring.fetch_outages, api_responses=responses * 2)) == [
        ("hall", 0, at(0), at(1), at(2), 2, 6, 2),
        ("hall", 3, at(3), at(3), None, 1, 3, 1),
    ]


def test_feed_change_detection_ignores_failed_fetches(run):
    responses = [
        make_response(n, body, feed_id=1)
        for n, body in enumerate([b"a", None, b"a", b"b", b"a", b"a", None])
    ]
    result_df = run(
        monitoring.feed_freshness,
        api_responses=responses * 2,
        feeds=[{"feed_id": 1}, {"feed_id": 2}],
    )
    assert values(result_df.drop("source_system", "endpoint", "city")) == [
        (1, 7, 3, 1, at(6), at(5), at(4)),
        (2, 0, 0, 0, None, None, None),
    ]


def test_payload_counts_as_new_only_for_first_source(run):
    responses = [
        make_response(1, b"xy", source_system="pier"),
        make_response(2, b"xy"),
        make_response(3, b"old"),
        make_response(4, None),
    ]
    assert values(
        run(
            monitoring.duplicate_fetch_report,
            api_responses=responses * 2,
            job_ledger=[job("old")],
        )
    ) == [
        ("hall", "events", 2, 0, 1, 1, 5, 1.0),
        ("pier", "events", 1, 1, 0, 0, 0, 0.0),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    contents = [
        make_page("a:x"),
        make_page("a:y", "a:x"),
        make_page("a:y"),
        make_page("a:z", {}),
        make_page("a:x"),
    ]
    result_df = run(
        events.event_history,
        **make_ledger_and_objects(
            *((str(n), "pending", content) for n, content in enumerate(contents))
        ),
    )
    assert values(
        result_df,
        "version_no",
        "event_name",
        "valid_from",
        "valid_to",
        "is_current",
        "sightings",
    ) == [
        (1, "x", at(0), at(2), False, 2),
        (2, "y", at(2), at(4), False, 1),
        (3, "x", at(4), None, True, 1),
    ]


def test_lineage_counts_only_processed_pages(run):
    pages = [
        ("p", "completed", make_page("a")),
        ("q", "completed", make_page("a", "b", "a")),
        ("r", "failed", make_page("a")),
    ]
    assert values(
        run(events.event_lineage, **make_ledger_and_objects(*pages)).drop(
            "last_file_path"
        )
    ) == [
        ("a", 3, 2, 1, "batch_p", "batch_q", 2),
        ("b", 1, 1, 1, "batch_q", "batch_q", 1),
    ]


def test_stale_overwrite_risk_flags_only_older_rows_with_different_values(run):
    pages = [
        ("older", "failed", make_page("a:old", "b:same")),
        ("applied", "completed", make_page("a:new", "b:same", "c:old")),
        ("newer", "pending", make_page("c:new")),
    ]
    result_df = run(events.stale_overwrite_risk, **make_ledger_and_objects(*pages))
    assert values(result_df) == [("a", "older", "applied", None, None, 1)]


def test_repairs_are_ranked_by_missing_event_count(run):
    pages = [
        ("p", "failed", make_page("a", "b", "b")),
        ("q", "failed", make_page("c", {})),
        ("r", "failed", None),
    ]
    result_df = run(
        events.failed_file_impact,
        **make_ledger_and_objects(*pages),
        silver_events=[{"event_id": "a"}],
    )
    assert values(result_df.drop("batch_id")) == [
        ("p", True, 2, 1, 1),
        ("q", False, 1, 1, 1),
        ("r", False, 0, 0, 3),
    ]


def test_groups_relisted_events_transitively_by_url_or_show_key(run):
    show_key = {"venue_id": "v", "attraction_id": "t", "event_datetime": NOON}
    rows = [
        {"event_url": "u"},
        {"event_url": "u", **show_key},
        {"event_url": "", **show_key},
        {"event_url": ""},
    ]
    silver_rows = [
        {"event_id": event_id, **row}
        for event_id, row in zip("abcd", rows, strict=True)
    ]
    result_df = run(events.relisted_event_groups, silver_events=silver_rows)
    assert values(result_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_lists_pending_job_with_missing_object(run):
    pages = [
        ("held", "pending", b"x"),
        ("lost", "pending", None),
        ("done", "completed", b"y"),
    ]
    result_df = run(files.waiting_silver_files, **make_ledger_and_objects(*pages))
    assert values(result_df, "ingestion_id", "content") == [
        ("held", b"x"),
        ("lost", None),
    ]
