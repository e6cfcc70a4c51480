"""Test the ledger state machines against a sequential reference implementation."""

from __future__ import annotations

from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from quaybook.operators.replay import get_replayed_jobs, trace_calls
from quaybook.operators.transitions import is_transition_allowed
from quaybook.plans.recovery import reset_jobs
from quaybook.schemas import CALL_SCHEMA, LEDGER_SCHEMA, STAGES
from tests.building import (
    JOBS_IN_ALL_STATES,
    at,
    make_call,
    make_df,
    job,
    generate_calls,
    seed_lake,
)
from tests.comparing import collect_dicts, values

STATUS_TRANSITIONS = {
    ("start", "pending"): "processing",
    ("complete", "processing"): "completed",
    ("fail", "processing"): "failed",
    ("retry", "failed"): "pending",
}


def index_jobs_by_id(jobs):
    return {row["ingestion_id"]: dict(row) for row in jobs}


def reference_apply_call(row, call):
    """Apply a call to the job row in place and return the outcome."""
    stage = call["stage"]
    verb = call["verb"]
    called_at = call["called_at"]
    if not row:
        return "unknown_job"
    if verb != "reset" and (
        stage not in STAGES or verb not in dict(list(STATUS_TRANSITIONS))
    ):
        return "invalid"
    if verb != "reset" and (verb, row[f"{stage}_status"]) not in STATUS_TRANSITIONS:
        return "refused"
    for name in STAGES if verb == "reset" else [stage]:
        started_col = f"{name}_started_at"
        finished_col = f"{name}_finished_at"
        duration_col = f"{name}_run_duration_seconds"
        row[f"{name}_status"] = STATUS_TRANSITIONS.get(
            (verb, row[f"{name}_status"]), "pending"
        )
        if verb == "start":
            row[started_col] = called_at
        elif verb == "complete":
            row[finished_col] = called_at
            seconds = row[started_col] and Decimal(
                (called_at - row[started_col]).total_seconds()
            )
            row[duration_col] = row[started_col] and int(
                seconds.quantize(1, ROUND_HALF_UP)
            )
        elif verb == "fail":
            row["error_msg"] = call["error_msg"]
        else:
            row.update(
                dict.fromkeys([started_col, finished_col, duration_col, "error_msg"])
            )
    return "applied"


def reference_replay_calls(jobs, calls):
    jobs, audit_trail = index_jobs_by_id(jobs), []
    for _, call in sorted(
        {(call["called_at"], call["call_id"]): call for call in calls}.items()
    ):
        row = jobs.get(call["ingestion_id"], {})
        statuses_before = row.get("bronze_status"), row.get("silver_status")
        outcome = reference_apply_call(row, call)
        audit_trail.append(
            (
                call["call_id"],
                outcome,
                *statuses_before,
                row.get("bronze_status"),
                row.get("silver_status"),
            )
        )
    return jobs, sorted(audit_trail)


@pytest.mark.parametrize("verb", ["start", "complete", "fail", "retry"])
def test_applies_only_allowed_transitions(spark, lake, verb):
    targets = enumerate(
        product(
            [*index_jobs_by_id(JOBS_IN_ALL_STATES), "unknown", None],
            [*STAGES, None],
            [5, 0],
        )
    )
    calls = [
        make_call(call_id, job_id, stage, verb, seconds, error_msg=stage)
        for call_id, (job_id, stage, seconds) in targets
    ]
    ledger = seed_lake(lake, job_ledger=JOBS_IN_ALL_STATES).ledger
    assert values(
        ledger.apply(make_df(spark, CALL_SCHEMA, calls * 2), verb).rows, "applied"
    ) == [1] * 6 + [2]
    assert (
        index_jobs_by_id(collect_dicts(ledger.read()))
        == reference_replay_calls(JOBS_IN_ALL_STATES, calls)[0]
    )
    assert ledger.apply(make_df(spark, CALL_SCHEMA, calls), verb).count == 0


def test_reset_works_from_any_state_and_reports_unknown_ids(spark, lake):
    calls = [
        make_call(call_id, job_id, None, "reset", 0)
        for call_id, job_id in enumerate(
            [*index_jobs_by_id(JOBS_IN_ALL_STATES[1:]), "unknown"]
        )
    ]
    lake = seed_lake(lake, job_ledger=JOBS_IN_ALL_STATES)
    reset_jobs(lake, make_df(spark, CALL_SCHEMA, calls))
    assert (
        index_jobs_by_id(collect_dicts(lake.ledger.read()))
        == reference_replay_calls(JOBS_IN_ALL_STATES, calls)[0]
    )
    assert values(
        spark.read.parquet(f"{lake.root}/reports/ids_without_job"), "ingestion_id"
    ) == ["unknown"]


def test_replay_preserves_call_order_across_segments(spark, as_if_large):
    calls = generate_calls(2000, seconds=100)
    expected_jobs, expected_trail = reference_replay_calls(JOBS_IN_ALL_STATES, calls)
    input_dfs = make_df(spark, LEDGER_SCHEMA, JOBS_IN_ALL_STATES), make_df(
        spark, CALL_SCHEMA, calls
    )
    columns = (
        "call_id",
        "outcome",
        "bronze_before",
        "silver_before",
        "bronze_after",
        "silver_after",
    )
    assert values(trace_calls(*input_dfs), *columns) == expected_trail
    assert (
        index_jobs_by_id(JOBS_IN_ALL_STATES)
        | index_jobs_by_id(collect_dicts(get_replayed_jobs(*input_dfs)))
        == expected_jobs
    )


def test_status_persists_across_batches_within_task(spark):
    calls = [
        make_call(i, "a", "silver", ("start", "fail", "retry")[i % 3], i)
        for i in range(25_000)
    ]
    trace_df = trace_calls(
        make_df(spark, LEDGER_SCHEMA, [job("a")]), make_df(spark, CALL_SCHEMA, calls)
    )
    assert values(trace_df.groupBy("outcome").count()) == [("applied", 25_000)]


def test_claim_is_exclusive_and_settles_only_jobs_still_held(lake):
    lake = seed_lake(lake, job_ledger=[job("a"), job("b"), job("c")])
    other_ledger = replace(lake, worker="other").ledger
    claim = lake.ledger.claim("silver", lambda jobs: jobs)
    assert (claim.size, other_ledger.claim("silver", lambda jobs: jobs).size) == (3, 0)

    other_ledger.reset(lambda jobs: jobs.filter("ingestion_id = 'c'"))
    assert other_ledger.claim("silver", lambda jobs: jobs).size == 1
    lake.ledger.settle(
        claim,
        lambda jobs: jobs.withColumn(
            "problem", when(col("ingestion_id") == "b", "bad")
        ),
    )
    assert values(lake.ledger.read(), "ingestion_id", "silver_status", "error_msg") == [
        ("a", "completed", None),
        ("b", "failed", "bad"),
        ("c", "processing", None),
    ]


def test_release_stuck_skips_active_runs(lake):
    start_times = {"old": at(-3600), "just in time": at(-3599), "undated": None}
    started_jobs = [
        job(job_id, silver="processing", silver_started_at=start)
        for job_id, start in start_times.items()
    ]
    lake = seed_lake(lake, job_ledger=[job("new"), *started_jobs])
    claim = lake.ledger.claim("silver", lambda jobs: jobs)
    assert values(
        replace(lake, worker="other").ledger.release_stuck().rows, "ingestion_id"
    ) == ["old", "undated"]
    lake.ledger.settle(
        claim, lambda jobs: jobs.withColumn("problem", lit(None).cast("string"))
    )
    assert values(
        lake.ledger.read(), "ingestion_id", "bronze_status", "silver_status"
    ) == [
        ("just in time", "completed", "processing"),
        ("new", "completed", "completed"),
        ("old", "completed", "pending"),
        ("undated", "completed", "pending"),
    ]


def test_compaction_clusters_unfinished_jobs(lake, as_if_large):
    jobs = [
        job(str(i), silver="completed" if i % 50 else "pending") for i in range(1000)
    ]
    ledger = seed_lake(lake, job_ledger=jobs).ledger
    lake.existing_table("job_ledger").compact()
    assert index_jobs_by_id(collect_dicts(ledger.read())) == index_jobs_by_id(jobs)
    assert len(ledger.read().inputFiles()) == 8
    assert (
        len(
            set(
                values(
                    ledger.read().filter("silver_status = 'pending'"),
                    "_metadata.file_path",
                )
            )
        )
        == 1
    )


def test_unknown_stage_or_verb_raises():
    for stage, verb in [("gold", "start"), ("silver", "finish")]:
        with pytest.raises(ValueError, match="cannot"):
            is_transition_allowed(stage, verb)
