"""Job ledger lookups and bulk state transitions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quaybook.operators import jobs
from quaybook.operators.replay import trace_calls
from quaybook.operators.transitions import COMPLETE, FAIL, RESET, START
from quaybook.plans import recovery
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import STALE_CLAIM_TIMEOUT
from quaybook.queries.monitoring import LEDGER_SNAPSHOT_TIME
from quaybook.schemas import JOB_STATE_SCHEMA
from quaybook.sources.tables import read_table, read_tables


def _get_job_states(
    lake: Lake, updated_jobs: DataFrame | None = None, **defaults: bool | int
) -> DataFrame:
    """Return every job's state with extra columns from `updated_jobs`, falling back to `defaults` for other jobs."""
    ledger = lake.ledger.read()
    if updated_jobs is not None:
        ledger = ledger.join(
            updated_jobs.select("ingestion_id", *defaults), "ingestion_id", "left"
        )
    extra_columns = (
        coalesce(name, lit(default)).alias(name) for name, default in defaults.items()
    )
    return ledger.select("ingestion_id", *JOB_STATE_SCHEMA.names, *extra_columns)


def _apply_calls(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    return _get_job_states(
        lake,
        lake.ledger.apply(read_table(spark, data_dir, "job_calls"), verb).rows,
        applied=0,
    )


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs pending bronze or silver processing."""
    return jobs.get_pending_jobs(read_table(spark, data_dir, "job_ledger"))


def failed_silver_list(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Return an endpoint's failed silver jobs and their error messages for operator review."""
    return jobs.get_failed_silver_jobs(
        read_table(spark, data_dir, "job_ledger"), endpoint
    )


def lookup_jobs_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the job and its bronze and silver statuses for each batch ID in the retry requests."""
    return jobs.by_batch(*read_tables(spark, data_dir, "job_ledger", "retry_requests"))


def retry_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retry request's scope, HTTP status and the number of jobs it would requeue."""
    return jobs.resolve_retry_requests(
        *read_tables(spark, data_dir, "retry_requests", "job_ledger")
    )


def start_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply start calls to claim pending stages and set their start times, then return all job states."""
    return _apply_calls(spark, data_dir, START)


def complete_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply complete calls to processing stages, recording finish times and durations, and return all job states."""
    return _apply_calls(spark, data_dir, COMPLETE)


def fail_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fail calls to processing stages, recording error messages, and return all job states."""
    return _apply_calls(spark, data_dir, FAIL)


def requeue_failed_jobs(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Reset an endpoint's failed stages to pending, clear their timings and errors, and return all job states."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    requeued = lake.ledger.requeue(
        lambda ledger: jobs.filter_by_endpoint(ledger, endpoint)
    )
    return _get_job_states(
        lake, requeued.rows, bronze_requeued=False, silver_requeued=False
    )


def reset_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reset calls so that both stages rerun, and return all job states."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    reset_df = recovery.reset_jobs(
        lake, read_table(spark, data_dir, "job_calls").filter(col("verb") == RESET)
    )
    return _get_job_states(
        lake, reset_df.withColumn("was_reset", lit(True)), was_reset=False
    )


def release_stuck_jobs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LEDGER_SNAPSHOT_TIME,
    patience: timedelta = STALE_CLAIM_TIMEOUT,
) -> DataFrame:
    """Reset only the stages processing longer than the `patience` timeout to pending, and return all job states."""
    lake = replace(
        Lake.working_copy(spark, data_dir, "job_ledger"), clock=lambda: as_of
    )
    return _get_job_states(
        lake,
        lake.ledger.release_stuck(patience).rows,
        bronze_released=False,
        silver_released=False,
    )


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full worker call log in order and return each job's final state."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    lake.ledger.replay(read_table(spark, data_dir, "job_calls"))
    return _get_job_states(lake)


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with each call's outcome and the stage statuses before and after it."""
    return trace_calls(*read_tables(spark, data_dir, "job_ledger", "job_calls")).select(
        "call_id",
        "ingestion_id",
        "outcome",
        "bronze_before",
        "silver_before",
        "bronze_after",
        "silver_after",
    )
