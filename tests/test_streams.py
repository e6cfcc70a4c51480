"""Streaming tests with out-of-order input, multiple batches and mid-batch failures. Malformed pages are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from quaybook.queries import streams_sql
from quaybook.reports.store import reconcile_store
from quaybook.schemas import EVENT_COLUMNS
from quaybook.sources.tables import stream_table
from quaybook.streaming import calls, fetches, ingest
from tests.building import (
    JOBS_IN_ALL_STATES,
    append_input_rows,
    at,
    make_call,
    job,
    generate_calls,
    make_page,
    make_response,
    staged,
)
from tests.comparing import assert_matches_sql, values

KNOWN_PAGE = make_page("a:known")


@pytest.fixture
def feed(spark, tmp_path, stop_after):
    """Feed rows to a stream in three randomly ordered batches.

    The second batch is interrupted one commit later on each retry until it succeeds.
    """

    def run_batches(start_query, lake, table_name, rows):
        rows = random.Random(11).sample(rows, len(rows))
        for batch in range(3):
            append_input_rows(tmp_path, table_name, rows[batch::3])
            for commit_limit in count():
                stop_after(commit_limit if batch == 1 else -1)
                try:
                    start_query(
                        lake, stream_table(spark, str(tmp_path), table_name)
                    ).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)

    return run_batches


def generate_responses():
    rng = random.Random(12)
    bodies = [
        None,
        b"",
        b"{",
        KNOWN_PAGE,
        make_page("a", {}),
        *(make_page(f"{n % 7}:{n}", f"{n % 5}:again {n}") for n in range(20)),
    ]
    responses = []
    for fetch_id in range(120):
        seconds = rng.randrange(12) * 900
        timestamps = {
            "fetched_at": at(seconds),
            "received_at": at(seconds + rng.choice([1, 600, 601, 10**6])),
        }
        endpoint = rng.choice(["events"] * 4 + ["Events"])
        source_fields = {
            "source_system": rng.choice(["hall", "pier"]),
            "endpoint": endpoint,
        }
        responses.append(
            make_response(
                fetch_id,
                rng.choice(bodies),
                attempts=rng.randint(1, 3),
                **timestamps,
                **source_fields,
            )
        )
    return responses + responses[:40]


def test_landing_deduplicates_by_content_hash(lake, feed, tmp_path):
    lake = replace(
        lake,
        seeds={
            "job_ledger": append_input_rows(
                tmp_path, "job_ledger", [job("known", content=KNOWN_PAGE)]
            )
        },
    )
    existing_jobs_df = lake.ledger.read()
    feed(ingest.start_landing, lake, "api_responses", generate_responses())
    landed_df = (
        ingest.summarize_landed_contents(lake)
        .join(existing_jobs_df, "content_hash", "left_anti")
        .drop("registered_fetch_id")
    )
    expected_sql = (
        f"SELECT * EXCLUDE (registered_fetch_id) FROM ({streams_sql.NEW_CONTENTS})"
    )
    assert_matches_sql(landed_df, expected_sql, str(tmp_path))
    findings = values(
        reconcile_store(lake.ledger.read(), lake.store.table.read()), "finding"
    )
    assert findings == ["missing"] + ["ok"] * landed_df.count()


def test_late_pages_never_overwrite_newer_ones(lake, feed, tmp_path):
    seeds = {
        "job_ledger": append_input_rows(
            tmp_path, "job_ledger", [job("known", content=KNOWN_PAGE)]
        ),
        "live_events": append_input_rows(
            tmp_path,
            "silver_events",
            [{"event_id": event_id, "locale": "old"} for event_id in "a1"],
        ),
    }
    lake = replace(lake, seeds=seeds)
    feed(ingest.start_event_merge, lake, "api_responses", generate_responses())
    merged_df = ingest.live_events(lake).read().select(*EVENT_COLUMNS)
    assert_matches_sql(merged_df, streams_sql.SILVER_AFTER_FETCHED_PAGES, str(tmp_path))
    assert values(ingest.refused_pages(lake).read(), "reason") == [
        "null_key",
        "unreadable",
        "unreadable",
    ]


def test_late_staged_rows_never_overwrite_newer_ones(lake, feed, tmp_path, as_if_large):
    rng = random.Random(13)
    keys = [None, "a", "A", "a ", *"bcdefg"]
    rows = [
        staged(n, rng.choice(keys), staged_at=at(rng.randrange(4)), locale=str(n))
        for n in range(90)
    ]
    feed(ingest.start_staging_merge, lake, "staged_events", rows + rows[:30])
    assert_matches_sql(
        ingest.latest_staged_events(lake).read(),
        streams_sql.LATEST_STAGED_ROWS,
        str(tmp_path),
    )


def test_each_fetch_is_counted_once_in_its_hourly_window(lake, feed, tmp_path):
    feed(fetches.start_fetch_monitor, lake, "api_responses", generate_responses())
    assert_matches_sql(
        fetches.fetch_hours(lake).read(), streams_sql.HOURLY_FETCHES, str(tmp_path)
    )


def test_late_response_does_not_overwrite_latest_feed_status(lake, feed, tmp_path):
    feed_ids = [None, *range(12)]
    responses = [
        {
            **row,
            "feed_id": feed_ids[row["fetch_id"] % len(feed_ids)],
            "http_status": 200 + row["fetch_id"],
        }
        for row in generate_responses()
    ]
    feed(
        fetches.start_feed_monitor,
        lake,
        "api_responses",
        [*responses, make_response(500, None, feed_id=99)],
    )
    assert_matches_sql(
        fetches.feed_statuses(lake).read(),
        streams_sql.LATEST_FEED_RESPONSES,
        str(tmp_path),
    )


def test_statuses_follow_event_time_not_arrival_order(spark, lake, feed, tmp_path):
    lake = replace(
        lake,
        seeds={
            "job_ledger": append_input_rows(tmp_path, "job_ledger", JOBS_IN_ALL_STATES)
        },
    )
    call_log = generate_calls(600, seconds=100)
    # The last batch holds late arrivals and some duplicates, all from the later half of the calls.
    later_calls = [call for call in call_log if call["called_at"] >= at(50)]
    feed(
        calls.start_status_monitor,
        lake,
        "job_calls",
        [call for call in call_log if call not in later_calls[:60]],
    )
    append_input_rows(tmp_path, "job_calls", later_calls[:80])
    calls.start_status_monitor(
        lake, stream_table(spark, str(tmp_path), "job_calls")
    ).awaitTermination()
    assert_matches_sql(
        calls.job_statuses(lake).read(), streams_sql.CALLED_JOB_STATUSES, str(tmp_path)
    )


def test_start_and_end_calls_are_matched_in_any_arrival_order(lake, feed, tmp_path):
    feed(
        calls.start_timeout_monitor,
        lake,
        "job_calls",
        generate_calls(900, seconds=200 * 180),
    )
    outcomes_df = calls.stage_outcomes(lake).read()
    assert_matches_sql(outcomes_df, streams_sql.START_OUTCOMES, str(tmp_path))
    assert {None, 0, 15 * 60 * 10**6} <= set(values(outcomes_df, "elapsed_micros"))


def test_late_call_replays_only_affected_job(spark, lake, tmp_path):
    job_ids = [f"job{index}" for index in range(100)]
    lake = replace(
        lake,
        seeds={
            "job_ledger": append_input_rows(
                tmp_path, "job_ledger", map(job, [*job_ids, "late"])
            )
        },
    )
    for batch in range(5):
        on_time_calls = [
            make_call(1000 * batch + index, job_id, "silver", "start", batch)
            for index, job_id in enumerate(job_ids)
        ]
        append_input_rows(
            tmp_path,
            "job_calls",
            [
                *on_time_calls,
                make_call(-1 - batch, "late", "silver", "start", -1 - batch),
            ],
        )
        calls.start_status_monitor(
            lake, stream_table(spark, str(tmp_path), "job_calls")
        ).awaitTermination()
    assert calls.call_trail(lake).read().count() == 505
    assert calls.call_trail(lake).read_unmerged().count() == 505 + (1 + 2 + 3 + 4)
    assert_matches_sql(
        calls.job_statuses(lake).read(), streams_sql.CALLED_JOB_STATUSES, str(tmp_path)
    )
