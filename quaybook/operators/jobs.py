"""Ledger queries for pending jobs, failed jobs and batch id lookups."""

from __future__ import annotations

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quaybook.operators.joins import join_lookup, prefilter_by_batch_keys
from quaybook.schemas import BRONZE, PROCESSING, SILVER, STAGES

WORK_ITEM_COLUMNS = ("ingestion_id", "batch_id", "file_path", "endpoint")

LANDED = "bronze_status = 'completed'"
NOT_LANDED = "bronze_status IN ('pending', 'failed')"
PENDING_BRONZE = "bronze_status = 'pending' AND silver_status = 'pending'"
PENDING_SILVER = "bronze_status = 'completed' AND silver_status = 'pending'"
PROCESSED = "bronze_status = 'completed' AND silver_status = 'completed'"
FAILED_SILVER = "silver_status = 'failed'"
FAILED_ANY_STAGE = "bronze_status = 'failed' OR silver_status = 'failed'"
IN_PROGRESS = "bronze_status = 'processing' OR silver_status = 'processing'"


def filter_by_endpoint(jobs: DataFrame, endpoint: str) -> DataFrame:
    """Return the jobs whose endpoint matches exactly."""
    return jobs.filter(col("endpoint") == endpoint)


def is_stale(stage: str, started_before: datetime) -> Column:
    """Check whether a stage is still processing with a start time that is null or before the cutoff."""
    started_at = col(f"{stage}_started_at")
    return (col(f"{stage}_status") == PROCESSING) & (
        started_at.isNull() | (started_at < lit(started_before))
    )


def get_pending_jobs(jobs: DataFrame) -> DataFrame:
    """Return the bronze and silver work items, each labeled with its pending `stage`."""
    stage = when(expr(LANDED), SILVER).otherwise(BRONZE)
    return jobs.filter(expr(PENDING_BRONZE) | expr(PENDING_SILVER)).select(
        "ingestion_id", stage.alias("stage"), "batch_id", "file_path", "endpoint"
    )


def get_failed_silver_jobs(jobs: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's work items whose silver stage failed, with their error messages."""
    return (
        filter_by_endpoint(jobs, endpoint)
        .filter(FAILED_SILVER)
        .select(*WORK_ITEM_COLUMNS, "error_msg")
    )


def get_distinct_batch_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct `batch_id` values, excluding nulls and empty strings."""
    return requests.filter("batch_id <> ''").select("batch_id").distinct()


def by_batch(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested batch, with its job and both stage statuses if the job exists."""
    batch_ids = get_distinct_batch_ids(requests)
    return batch_ids.join(
        prefilter_by_batch_keys(batch_ids, jobs, ["batch_id"]), "batch_id", "left"
    ).select(
        "batch_id",
        isnotnull("ingestion_id").alias("job_found"),
        "ingestion_id",
        "file_path",
        "endpoint",
        "bronze_status",
        "silver_status",
    )


def resolve_retry_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each retry request's HTTP status and the number of jobs it would requeue in isolation.

    A batch id takes precedence over an endpoint. A batch that is unknown or has no silver failure gets 404,
    an endpoint gets 200 even without failures, and a request that specifies neither gets 400.
    """
    scoped_requests = requests.selectExpr(
        "request_id",
        "CASE WHEN batch_id <> '' THEN 'batch' WHEN endpoint <> '' THEN 'endpoint' END AS retry_scope",
        "IF(batch_id <> '', batch_id, endpoint) AS argument",
    ).distinct()
    join_key = ["retry_scope", "argument"]
    failure_counts = (
        jobs.filter(FAILED_SILVER)
        .unpivot([], [col("batch_id").alias("batch"), "endpoint"], *join_key)
        .groupBy(*join_key)
        .agg(count("*").alias("failed"))
    )
    status = (
        when(isnull("retry_scope"), HTTPStatus.BAD_REQUEST.value)
        .when(
            (col("retry_scope") == "batch") & isnull("failed"),
            HTTPStatus.NOT_FOUND.value,
        )
        .otherwise(HTTPStatus.OK.value)
    )
    return join_lookup(
        scoped_requests, failure_counts, join_key, "left", salt_by=["request_id"]
    ).select(
        "request_id",
        "retry_scope",
        status.alias("http_status"),
        zeroifnull("failed").alias("requeued"),
    )


def unpivot_stages(jobs: DataFrame) -> DataFrame:
    """Return one row per job and `stage`, with its `status`, `started_at`, `finished_at` and `run_duration_seconds`."""
    fields = ("status", "started_at", "finished_at", "run_duration_seconds")
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            *(col(f"{stage}_{name}").alias(name) for name in fields),
        )
        for stage in STAGES
    )
    return jobs.select("*", inline(array(*stage_structs)))
