"""Streaming monitors over worker calls: job statuses and stage timeouts.

Both store the calls in a log and recompute only the results that the incoming calls can affect.
A late call therefore corrects earlier results, at a cost that scales with its lateness rather than the log size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quaybook.functions.times import to_micros, micros_between, period_number
from quaybook.operators.joins import join_lookup
from quaybook.operators.keyed import upsert_rows
from quaybook.operators.ordered import PartitionedTimelines
from quaybook.operators.replay import TRACE_STATUS_COLUMNS, trace_calls
from quaybook.operators.transitions import COMPLETE, FAIL, START
from quaybook.plans.lake import Lake
from quaybook.runtime.scratch import materialize, create_empty_df, save
from quaybook.schemas import (
    CALL_ORDER,
    COMPLETED,
    FAILED,
    LONG,
    STAGES,
    STRING,
    TIMESTAMP,
    build_struct,
)
from quaybook.storage.table import Table
from quaybook.streaming.runner import start_stream

STAGE_TIMEOUT = timedelta(minutes=15)

LOGGED_CALL_SCHEMA = build_struct(
    call_id=LONG, ingestion_id=STRING, stage=STRING, verb=STRING, called_at=TIMESTAMP
)
TRACED_CALL_SCHEMA = build_struct(
    LOGGED_CALL_SCHEMA, outcome=STRING, **dict.fromkeys(TRACE_STATUS_COLUMNS, STRING)
)
JOB_STATUS_SCHEMA = build_struct(
    ingestion_id=STRING,
    bronze_status=STRING,
    silver_status=STRING,
    applied_calls=LONG,
    ignored_calls=LONG,
    last_called_at=TIMESTAMP,
)
STAGE_OUTCOME_SCHEMA = build_struct(
    call_id=LONG,
    ingestion_id=STRING,
    stage=STRING,
    outcome=STRING,
    end_call_id=LONG,
    elapsed_micros=LONG,
)

_CALL_COUNT_EXPRS = {
    "applied_calls": "count_if(outcome = 'applied')",
    "ignored_calls": "count_if(outcome <> 'applied')",
}


def job_statuses(lake: Lake) -> Table:
    return lake.table("job_statuses", JOB_STATUS_SCHEMA, ["ingestion_id"])


def call_trail(lake: Lake) -> Table:
    """Return the audit trail table: one row per call, with the job's statuses before and after it."""
    return lake.table(
        "call_trail", TRACED_CALL_SCHEMA, ["call_id"], cluster_by=["called_at"]
    )


def stage_outcomes(lake: Lake) -> Table:
    return lake.table("stage_outcomes", STAGE_OUTCOME_SCHEMA, ["call_id"])


def start_status_monitor(
    lake: Lake, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the `job_statuses` table by applying each job's calls in event-time order.

    Initial statuses come from the ledger, which is not modified. Calls are ignored if their job is not
    in the ledger when they arrive.
    """
    return start_stream(
        lake,
        "status_monitor",
        calls.select(*LOGGED_CALL_SCHEMA.names),
        _update_job_statuses,
        every,
    )


def start_timeout_monitor(
    lake: Lake, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that records the outcome of each start call in the `stage_outcomes` table.

    The outcome is `timed_out` until an end call with a timestamp within the timeout arrives.
    """
    is_monitored = (
        isnotnull("ingestion_id")
        & col("stage").isin(*STAGES)
        & col("verb").isin(START, COMPLETE, FAIL)
    )
    return start_stream(
        lake,
        "timeout_monitor",
        calls.filter(is_monitored).select(*LOGGED_CALL_SCHEMA.names),
        _update_stage_outcomes,
        every,
    )


def match_starts_to_ends(calls: DataFrame) -> DataFrame:
    """Match each start call to the next end call for the same job and stage, if it falls within the timeout.

    `calls` must be deduplicated and contain only start, complete and fail calls.
    """
    # In reverse time order, with ends before starts on ties, the previous end is the chronologically next one.
    reverse_sort_keys = {
        "time_back": bitwise_not(unix_micros("called_at")),
        "is_start": col("verb") == START,
        "id_back": bitwise_not("call_id"),
    }
    timelines = PartitionedTimelines.of(
        calls.withColumns(reverse_sort_keys),
        ["ingestion_id", "stage"],
        list(reverse_sort_keys),
    )
    with_next_end = timelines.with_previous(
        "next_end", when(~col("is_start"), struct("call_id", "verb", "called_at"))
    )
    end_call = when(
        micros_between("called_at", "next_end.called_at") <= to_micros(STAGE_TIMEOUT),
        col("next_end"),
    )
    return with_next_end.rows.filter("is_start").select(
        *calls.columns,
        when(end_call.isNull(), "timed_out")
        .when(end_call["verb"] == FAIL, FAILED)
        .otherwise(COMPLETED)
        .alias("outcome"),
        end_call["call_id"].alias("end_call_id"),
        micros_between("called_at", end_call["called_at"]).alias("elapsed_micros"),
    )


def _update_job_statuses(lake: Lake, calls: DataFrame, batch_number: int) -> None:
    """Roll each affected job back to its earliest new call, then replay the logged and new calls from there."""
    statuses_table = job_statuses(lake)
    trail_table = call_trail(lake)
    # The statuses are committed last and record the matching trail version. Until that commit, a retried
    # batch reads the same state as its first attempt.
    notes = statuses_table.snapshot().notes
    if (
        notes.get("last batch") == str(batch_number)
        or not (new_calls := save(calls)).count
    ):
        return
    earliest_calls_df = new_calls.rows.groupBy("ingestion_id").agg(
        F.min("called_at").alias("since")
    )
    current_statuses_df = _get_current_statuses(lake, earliest_calls_df).join(
        earliest_calls_df, "ingestion_id"
    )
    has_late_calls = col("since") <= col("last_called_at")
    affected_jobs = save(
        current_statuses_df,
        since=unix_micros(F.min(when(has_late_calls, col("since")))),
    )

    reverted_calls_df = create_empty_df(lake.spark, TRACED_CALL_SCHEMA)
    if affected_jobs.metrics["since"] is not None:
        trail_df = trail_table.read(trail_table.snapshot(int(notes["trail version"])))
        recent_df = trail_df.filter(
            col("called_at") >= timestamp_micros(lit(affected_jobs.metrics["since"]))
        )
        late_jobs_df = affected_jobs.rows.filter(has_late_calls).select(
            "ingestion_id", "since"
        )
        late_job_calls_df = join_lookup(
            recent_df, late_jobs_df, ["ingestion_id"], "inner", salt_by=["call_id"]
        )
        reverted_calls_df = materialize(late_job_calls_df.filter("called_at >= since"))

    rolled_back_df = _apply_status_transitions(
        affected_jobs.rows, reverted_calls_df, forwards=False
    )
    traced_df = trace_calls(
        rolled_back_df,
        new_calls.rows.unionByName(reverted_calls_df.select(*LOGGED_CALL_SCHEMA.names)),
    )
    replayed_df = trail_table.patch(
        traced_df.filter("outcome <> 'unknown_job'").select(*TRACED_CALL_SCHEMA.names)
    ).rows
    progress = {
        "last batch": str(batch_number),
        "trail version": str(trail_table.snapshot().version),
    }
    statuses_table.patch(
        _apply_status_transitions(rolled_back_df, replayed_df, forwards=True),
        notes=progress,
    )


def _get_current_statuses(lake: Lake, jobs_df: DataFrame) -> DataFrame:
    """Return the statuses of the given jobs from the `job_statuses` table, falling back to the ledger."""
    defaults = {**dict.fromkeys(_CALL_COUNT_EXPRS, lit(0)), "last_called_at": lit(None)}
    ledger_df = (
        lake.ledger.read()
        .join(jobs_df, "ingestion_id", "left_semi")
        .withColumns(defaults)
    )
    statuses_df = job_statuses(lake).read().join(jobs_df, "ingestion_id", "left_semi")
    return upsert_rows(
        ledger_df.select(*JOB_STATUS_SCHEMA.names), statuses_df, ["ingestion_id"]
    )


def _apply_status_transitions(
    statuses_df: DataFrame, traced_df: DataFrame, *, forwards: bool
) -> DataFrame:
    """Apply the traced calls to the statuses, or roll them back if `forwards` is False."""
    agg_func, suffix, sign = (
        (max_by, "after", 1) if forwards else (min_by, "before", -1)
    )
    changes_df = traced_df.groupBy("ingestion_id").agg(
        *(
            agg_func(f"{stage}_{suffix}", struct(*CALL_ORDER)).alias(stage)
            for stage in STAGES
        ),
        *(
            (sign * expr(count_expr)).alias(f"more_{name}")
            for name, count_expr in _CALL_COUNT_EXPRS.items()
        ),
        F.max("called_at").alias("latest"),
    )
    return statuses_df.join(changes_df, "ingestion_id", "left").select(
        "ingestion_id",
        *(
            coalesce(stage, f"{stage}_status").alias(f"{stage}_status")
            for stage in STAGES
        ),
        *(
            (col(name) + zeroifnull(f"more_{name}")).alias(name)
            for name in _CALL_COUNT_EXPRS
        ),
        greatest("last_called_at", "latest").alias("last_called_at"),
    )


def _update_stage_outcomes(lake: Lake, calls: DataFrame, _: int) -> None:
    # Calls are bucketed into slots as long as the timeout, so a matching end is in the start's slot or the next.
    log_table = lake.table(
        "stage_call_log", build_struct(LOGGED_CALL_SCHEMA, slot=LONG)
    )
    bucketed_df = calls.withColumn("slot", period_number("called_at", STAGE_TIMEOUT))
    new_calls = log_table.append(
        bucketed_df, first=F.min("slot") - 1, last=F.max("slot") + 1
    )
    if not new_calls.count:
        return
    slots_df = (
        new_calls.rows.withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("ingestion_id", "stage", (col("slot") + col("offset")).alias("slot"))
        .agg((F.min("offset") <= 0).alias("may_change"))
    )
    recent_df = log_table.read().filter(
        col("slot").between(new_calls.metrics["first"], new_calls.metrics["last"])
    )
    candidates_df = join_lookup(
        recent_df,
        slots_df,
        ["ingestion_id", "stage", "slot"],
        "inner",
        salt_by=["call_id"],
    )
    stage_outcomes(lake).patch(
        match_starts_to_ends(candidates_df.distinct())
        .filter("may_change")
        .select(*STAGE_OUTCOME_SCHEMA.names)
    )
