"""Guarded state machine for each job stage, with transitions applied to jobs in bulk.

pending --start--> processing --complete--> completed
   ^                   |
   +--retry-- failed <-+ fail            reset: both stages to pending, from any status
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct

from quaybook.functions.times import rounded_seconds_between
from quaybook.schemas import (
    CALL_ORDER,
    COMPLETED,
    FAILED,
    JOB_STATE_SCHEMA,
    PENDING,
    PROCESSING,
    STAGES,
)

START = "start"
COMPLETE = "complete"
FAIL = "fail"
RETRY = "retry"
RESET = "reset"
# Maps each guarded verb to its (required status, resulting status).
TRANSITIONS = {
    START: (PENDING, PROCESSING),
    COMPLETE: (PROCESSING, COMPLETED),
    FAIL: (PROCESSING, FAILED),
    RETRY: (FAILED, PENDING),
}


def is_transition_allowed(stage: str, verb: str) -> Column:
    """Check whether the stage's current status allows the transition, regardless of the other stage."""
    if stage not in STAGES or verb not in TRANSITIONS:
        raise ValueError(f"cannot {verb!r} the stage {stage!r}")
    return col(f"{stage}_status") == TRANSITIONS[verb][0]


def move(
    jobs: DataFrame,
    stage: str,
    verb: str,
    *,
    when: Column | None = None,
    at: Column | None = None,
    message: Column | None = None,
) -> DataFrame:
    """Apply a transition to the jobs that match `when` and whose stage allows it. Other jobs are unchanged.

    `start` and `complete` require the timestamp `at`, and `fail` accepts an error `message`.
    """
    condition = (
        is_transition_allowed(stage, verb)
        if when is None
        else when & is_transition_allowed(stage, verb)
    )
    updates = {
        f"{stage}_status": lit(TRANSITIONS[verb][1]),
        **_get_transition_updates(stage, verb, at, message),
    }
    return _update_where(jobs, condition, updates)


def reset_stages(jobs: DataFrame, *stages: str) -> DataFrame:
    """Reset the stages to pending from any status, clearing timestamps, durations and the error message."""
    return jobs.withColumns(
        {
            name: value
            for stage in stages
            for name, value in _get_initial_stage_values(stage).items()
        }
    )


def release_stage(jobs: DataFrame, stage: str, when: Column) -> DataFrame:
    """Revert a started stage to pending for jobs that match `when`, preserving the other stage and error message."""
    return _update_where(
        jobs, when, {f"{stage}_status": lit(PENDING), f"{stage}_started_at": None}
    )


def apply_first_calls(jobs: DataFrame, calls: DataFrame, verb: str) -> DataFrame:
    """Apply the earliest call with this verb per job and stage; the guard would reject any later one.

    Returns only the jobs that changed, with the number of applied calls in `applied`.
    """
    call = struct(*CALL_ORDER, "error_msg")
    earliest_calls = (
        calls.filter(col("verb") == verb)
        .groupBy("ingestion_id")
        .agg(
            *(
                F.min(F.when(col("stage") == stage, call)).alias(f"{stage}_call")
                for stage in STAGES
            )
        )
    )
    allowed_calls = {
        f"{stage}_call": F.when(
            is_transition_allowed(stage, verb), col(f"{stage}_call")
        )
        for stage in STAGES
    }
    affected_jobs = (
        jobs.join(earliest_calls, "ingestion_id")
        .withColumns(allowed_calls)
        .withColumn(
            "applied", sum(isnotnull(name).cast("int") for name in allowed_calls)
        )
        .filter("applied > 0")
    )
    # The stages share one error message, so when both fail the later call sets it.
    message = greatest(*allowed_calls)["error_msg"]
    for stage in STAGES:
        called_at = col(f"{stage}_call.called_at")
        affected_jobs = move(
            affected_jobs,
            stage,
            verb,
            when=called_at.isNotNull(),
            at=called_at,
            message=message,
        )
    return affected_jobs.drop(*allowed_calls)


def _update_where(
    jobs: DataFrame, condition: Column, updates: Mapping[str, Column | None]
) -> DataFrame:
    return jobs.withColumns(
        {
            name: F.when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _get_transition_updates(
    stage: str, verb: str, at: Column | None, message: Column | None
) -> dict[str, Column | None]:
    """Return the ledger column updates for an allowed transition, in addition to the status change."""
    if verb == RETRY:
        return _get_initial_stage_values(stage)
    if verb == FAIL:
        return {"error_msg": message}
    if at is None:
        raise ValueError(f"to {verb} a stage takes a time")
    if verb == START:
        return {f"{stage}_started_at": at}
    return {
        f"{stage}_finished_at": at,
        f"{stage}_run_duration_seconds": rounded_seconds_between(
            f"{stage}_started_at", at
        ),
    }


def _get_initial_stage_values(stage: str) -> dict[str, Column]:
    """Return the column values for a stage that has never run."""
    null_columns = (
        f"{stage}_started_at",
        f"{stage}_finished_at",
        f"{stage}_run_duration_seconds",
        "error_msg",
    )
    return {
        f"{stage}_status": lit(PENDING),
        **{
            name: lit(None).cast(JOB_STATE_SCHEMA[name].dataType)
            for name in null_columns
        },
    }
