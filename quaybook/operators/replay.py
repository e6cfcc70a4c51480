"""Replay a call log through the state machines, in parallel even within a single job.

Whether a call passes its guard depends on all earlier calls for its job, and one repeatedly failing job can
skew the log. For each stage, however, a call is a composable transition function from status to status, which
allows a parallel prefix scan. The sorted log is range-partitioned into even segments, each task composes its
segment's transitions without knowing the starting status, and those few statuses are resolved afterwards.

A status is encoded as one digit, and a transition as the digits that it maps `01234` to: `start` is `11234`.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    max_by,
    nvl2,
    repeat,
    struct,
    substring,
    when,
)

from quaybook.functions.times import rounded_seconds_between
from quaybook.functions.values import map_lookup
from quaybook.operators.joins import prefilter_by_batch_keys
from quaybook.operators.keyed import last_per_key
from quaybook.operators.ordered import SEGMENT, range_partition
from quaybook.operators.transitions import (
    COMPLETE,
    FAIL,
    RESET,
    RETRY,
    START,
    TRANSITIONS,
)
from quaybook.runtime.in_tasks import Batches, register_module_by_value
from quaybook.runtime.scratch import MaterializedResult, save
from quaybook.schemas import (
    BOOLEAN,
    CALL_ORDER,
    PENDING,
    STAGES,
    STATUSES,
    STRING,
    build_struct,
)

register_module_by_value(__name__)

# Codes follow the order of STATUSES. A fifth code, which no call changes, marks jobs missing from the ledger.
_STATUS_CODES = {status: str(index) for index, status in enumerate(STATUSES)}
_UNKNOWN_STATUS_CODE = "4"
_IDENTITY_TRANSITION = "01234"

_LOG_ORDER = ("ingestion_id", *CALL_ORDER)
# Maps each status column added by a trace to its stage.
TRACE_STATUS_COLUMNS = {
    f"{stage}_{suffix}": stage for suffix in ("before", "after") for stage in STAGES
}


def trace_calls(jobs: DataFrame, calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct call with its `outcome` and both stage statuses before and after (null for unknown jobs).

    The outcome is `unknown_job`, `invalid` (unknown verb or stage), `refused` (by the guard) or `applied`.
    `extra_columns` lists additional columns of `calls` to pass through.
    """
    log = calls.select(*_LOG_ORDER, "stage", "verb", *extra_columns).distinct()
    steps = log.withColumns(
        {f"{stage}_step": _encode_transition(stage) for stage in STAGES}
    )
    # Seed each job with a null-timestamp row that sorts first. Its constant transitions set the ledger's statuses.
    job_ids = calls.select("ingestion_id").distinct()
    seed_steps = job_ids.join(
        prefilter_by_batch_keys(job_ids, jobs, ["ingestion_id"]), "ingestion_id", "left"
    ).select(
        "ingestion_id",
        *(_encode_initial_transition(stage).alias(f"{stage}_step") for stage in STAGES),
    )
    outcome = (
        when(isnull("bronze_before"), "unknown_job")
        .when(
            expr(
                "verb = 'reset' OR bronze_before <> bronze_after OR silver_before <> silver_after"
            ),
            "applied",
        )
        .when(col("verb").isin(*TRANSITIONS) & col("stage").isin(*STAGES), "refused")
        .otherwise("invalid")
    )
    traced = _with_statuses(
        steps.unionByName(seed_steps, allowMissingColumns=True)
    ).filter("call_id IS NOT NULL")
    return traced.select(*log.columns, outcome.alias("outcome"), *TRACE_STATUS_COLUMNS)


def get_replayed_jobs(jobs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the final ledger rows for jobs with at least one applied call.

    Once the applied calls are known, each column is resolved with last-write-wins semantics.
    """
    verb, order = col("verb"), struct(*CALL_ORDER)

    def get_last_write(column: str, is_set: Column, is_cleared: Column) -> Column:
        """Return a struct with the `value` written by the last matching call, or null if no call matches."""
        value = struct(when(is_set, col(column)).alias("value"))
        return max_by(value, when(is_set | is_cleared | (verb == RESET), order))

    last_writes = {
        "error_msg": get_last_write("error_msg", verb == FAIL, verb == RETRY)
    }
    for stage in STAGES:
        stage_verb = when(col("stage") == stage, verb)
        last_writes[f"{stage}_status"] = max_by(
            struct(col(f"{stage}_after").alias("value")), order
        )
        last_writes[f"{stage}_started_at"] = get_last_write(
            "called_at", stage_verb == START, stage_verb == RETRY
        )
        last_writes[f"{stage}_finished_at"] = get_last_write(
            "called_at", stage_verb == COMPLETE, stage_verb == RETRY
        )
    updates = (
        trace_calls(jobs, calls, "error_msg")
        .filter("outcome = 'applied'")
        .groupBy("ingestion_id")
        .agg(
            struct(*(value.alias(name) for name, value in last_writes.items())).alias(
                "written"
            )
        )
    )
    final_values = {
        name: nvl2(f"written.{name}", f"written.{name}.value", name)
        for name in last_writes
    }
    # The duration is written with the finish time, after which only a reset can change the start time.
    durations = {
        f"{stage}_run_duration_seconds": nvl2(
            f"written.{stage}_finished_at",
            rounded_seconds_between(f"{stage}_started_at", f"{stage}_finished_at"),
            f"{stage}_run_duration_seconds",
        )
        for stage in STAGES
    }
    return (
        jobs.join(updates, "ingestion_id")
        .withColumns(final_values)
        .withColumns(durations)
        .drop("written")
    )


def _encode_transition(stage: str) -> Column:
    """Encode each call as a transition function for the given stage."""
    encodings = {
        verb: _IDENTITY_TRANSITION.replace(_STATUS_CODES[before], _STATUS_CODES[after])
        for verb, (before, after) in TRANSITIONS.items()
    }
    reset = _STATUS_CODES[PENDING] * len(STATUSES) + _UNKNOWN_STATUS_CODE
    transition = when(col("verb") == RESET, reset).when(
        col("stage") == stage, map_lookup("verb", encodings)
    )
    return coalesce(transition, lit(_IDENTITY_TRANSITION))


def _encode_initial_transition(stage: str) -> Column:
    return repeat(
        coalesce(
            map_lookup(f"{stage}_status", _STATUS_CODES), lit(_UNKNOWN_STATUS_CODE)
        ),
        len(_IDENTITY_TRANSITION),
    )


def _with_statuses(steps: DataFrame) -> DataFrame:
    """Add each stage's status before and after every step."""
    sorted_steps = range_partition(steps, _LOG_ORDER).sortWithinPartitions(*_LOG_ORDER)
    schema = build_struct(
        sorted_steps.schema,
        **dict.fromkeys(TRACE_STATUS_COLUMNS, STRING),
        ends_batch=BOOLEAN,
    )
    composed = save(
        sorted_steps.mapInArrow(_compose_partition_transitions, schema),
        last_segment=F.max(SEGMENT),
    )
    start_codes = {
        stage: _digit_at(lit(digits), col(SEGMENT))
        for stage, digits in _collect_partition_start_statuses(composed).items()
    }
    status_names = lit(list(STATUSES))
    return composed.rows.withColumns(
        {
            name: get(status_names, _digit_at(col(name), start_codes[stage]))
            for name, stage in TRACE_STATUS_COLUMNS.items()
        }
    )


def _compose_partition_transitions(batches: Batches) -> Batches:
    """Add the exclusive and inclusive prefix compositions of the partition's transitions to each row."""
    compose = cache(_compose_transitions)
    accumulated = dict.fromkeys(STAGES, _IDENTITY_TRANSITION)
    for batch in filter(len, batches):
        new_columns = {"ends_batch": pa.array(np.arange(len(batch)) == len(batch) - 1)}
        for stage in STAGES:
            steps = batch[f"{stage}_step"].to_numpy(zero_copy_only=False)
            prefixes = pa.array(
                list(accumulate(steps, compose, initial=accumulated[stage])),
                pa.string(),
            )
            new_columns |= {
                f"{stage}_before": prefixes[:-1],
                f"{stage}_after": prefixes[1:],
            }
            accumulated[stage] = prefixes[-1].as_py()
        for name in (*TRACE_STATUS_COLUMNS, "ends_batch"):
            batch = batch.append_column(name, new_columns[name])
        yield batch


def _collect_partition_start_statuses(composed: MaterializedResult) -> dict[str, str]:
    """Return each segment's starting status code, by stage. Collects one row per segment to the driver."""
    last_segment, end_rows = composed.metrics["last_segment"] or 0, {}
    if last_segment:
        last_rows = last_per_key(
            composed.rows.filter("ends_batch"), [SEGMENT], _LOG_ORDER
        )
        end_rows = {
            row[SEGMENT]: row
            for row in last_rows.select(SEGMENT, *TRACE_STATUS_COLUMNS).collect()
        }

    def get_segment_transitions(stage: str) -> list[str]:
        return [
            (
                end_rows[segment][f"{stage}_after"]
                if segment in end_rows
                else _IDENTITY_TRANSITION
            )
            for segment in range(last_segment)
        ]

    return {
        stage: "".join(
            accumulate(
                get_segment_transitions(stage),
                _compose_transitions,
                initial=_UNKNOWN_STATUS_CODE,
            )
        )
        for stage in STAGES
    }


def _compose_transitions(first: str, second: str) -> str:
    """Apply the transition `second` to `first`, which is either a status code or another transition."""
    return first.translate(str.maketrans(_IDENTITY_TRANSITION, second))


def _digit_at(digits: Column, index: Column) -> Column:
    # Cast to binary for constant-time indexing; a string would be scanned from the start.
    return F.ascii(substring(digits.cast("binary"), index + 1, 1).cast("string")) - ord(
        "0"
    )
