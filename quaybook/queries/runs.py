"""Bronze, silver and recovery runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaybook.functions.naming import byte_count, content_hash, content_type
from quaybook.operators import payloads
from quaybook.operators.joins import join_lookup, prefilter_by_batch_keys
from quaybook.plans import recovery
from quaybook.plans.backfill import backfill
from quaybook.plans.bronze import run_bronze
from quaybook.plans.datasets import (
    ATTRACTIONS,
    CSV_EXPORTS,
    EVENTS,
    PARQUET_EXPORTS,
    STRICT_EVENTS,
    VENUES,
    get_endpoint_datasets,
)
from quaybook.plans.ingest import ingest, run_concurrently
from quaybook.plans.lake import Lake
from quaybook.plans.silver import (
    diagnose_pages,
    rebuild_silver,
    run_silver,
    validate_pages,
)
from quaybook.runtime.scratch import materialize
from quaybook.sources.json_text import canonicalize_bodies
from quaybook.sources.polls import build_poll_responses
from quaybook.sources.tables import read_table, read_tables


def _create_working_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.working_copy(
        spark, data_dir, "job_ledger", "raw_objects", "silver_events"
    )


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses, recover jobs for known content, process pending event pages, and return the silver table."""
    lake = _create_working_lake(spark, data_dir)
    ingest(lake, read_table(spark, data_dir, "api_responses"))
    return EVENTS.rows(lake)


def canonical_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into a new lake with canonicalized JSON and return the ledger.

    Responses that differ only in whitespace or escaping are deduplicated to one job and one stored file.
    """
    lake = Lake.working_copy(spark, data_dir)
    ingest(lake, read_table(spark, data_dir, "api_responses"), canonical=True)
    return lake.ledger.read().select(
        "content_hash", "bytes_size", "batch_id", "bronze_status", "silver_status"
    )


def polled_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged poll from its replies, land the canonicalized bodies, and return each poll with its job.

    Polls of unknown feeds are reported.
    """
    lake = _create_working_lake(spark, data_dir)
    polls, feeds = read_tables(spark, data_dir, "feed_polls", "feeds")
    lake.report(
        "polls_without_feed",
        polls.select("feed_id", "poll_id")
        .join(feeds, "feed_id", "left_anti")
        .distinct(),
    )
    responses = materialize(canonicalize_bodies(build_poll_responses(polls, feeds)))
    run_bronze(lake, responses)
    poll_columns = ["feed_id", "request_url", "attempts", "http_status", "received_at"]
    hashed = responses.select(
        col("fetch_id").alias("poll_id"),
        *poll_columns,
        content_hash("body").alias("content_hash"),
    )
    results = materialize(hashed.distinct())
    join_keys = ["content_hash"]
    jobs = prefilter_by_batch_keys(
        results,
        lake.ledger.read().select(*join_keys, "batch_id", "bronze_status"),
        join_keys,
    )
    polls_with_jobs = join_lookup(results, jobs, join_keys, "left", salt_by=["poll_id"])
    return polls_with_jobs.select(*results.columns, "batch_id", "bronze_status")


def register_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a pending job per new payload and return each fetch's hash, batch ID, path and ledger decision."""
    ledger = _create_working_lake(spark, data_dir).ledger
    fetches = materialize(
        payloads.extract_fetch_metadata(
            read_table(spark, data_dir, "api_responses")
        ).distinct()
    )
    decisions = payloads.with_storage_paths(payloads.decisions(fetches, ledger.read()))
    ledger.register(payloads.get_earliest_fetches(fetches))
    return decisions.select(
        "fetch_id",
        "content_hash",
        "bytes_size",
        "batch_id",
        "file_path",
        content_type("file_type").alias("content_type"),
        "decision",
        "known_ingestion_id",
    )


def bronze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze for all endpoints and return the ledger with each job's outcome: new, relanded, lost or kept."""
    lake = _create_working_lake(spark, data_dir)
    run = run_bronze(lake, read_table(spark, data_dir, "api_responses"))
    outcomes = run.added.selectExpr("ingestion_id", "'new' AS outcome").union(
        run.retried.selectExpr(
            "ingestion_id", "IF(problem IS NULL, 'relanded', 'lost')"
        )
    )
    ledger = lake.ledger.read().join(outcomes, "ingestion_id", "left")
    return ledger.selectExpr(
        "content_hash",
        "ingestion_id",
        "source_system",
        "endpoint",
        "file_type",
        "source_url",
        "bytes_size",
        "batch_id",
        "file_path",
        "created_at",
        "bronze_status",
        "silver_status",
        "coalesce(outcome, 'kept') AS outcome",
    )


def bronze_retry_run(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Retry an endpoint's failed bronze jobs and return each with the size and hash of its stored file."""
    lake = _create_working_lake(spark, data_dir)
    retried = recovery.retry_bronze(
        lake, endpoint, read_table(spark, data_dir, "api_responses")
    )
    landed = lake.store.fetch(retried.select("file_path", "ingestion_id")).select(
        "ingestion_id",
        byte_count("content").alias("landed_bytes"),
        content_hash("content").alias("landed_hash"),
    )
    return retried.join(landed, "ingestion_id", "left").selectExpr(
        "ingestion_id",
        "batch_id",
        "file_path",
        "bronze_status",
        "silver_status",
        "CASE WHEN fetch_id IS NOT NULL THEN 'response' WHEN problem IS NULL THEN 'store' END AS bytes_from",
        "landed_bytes",
        "landed_hash",
        "error_msg",
    )


def duplicate_recovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish silver processing for refetched payloads and return each affected job's status before and after."""
    return recovery.recover_duplicates(
        _create_working_lake(spark, data_dir),
        read_table(spark, data_dir, "api_responses"),
    )


def silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all pending event pages into the silver table and return it."""
    lake = _create_working_lake(spark, data_dir)
    run_silver(lake, [EVENTS])
    return EVENTS.rows(lake)


def strict_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver, failing pages where an expected nested field is missing from every event, and return the table.

    This prevents a source that drops a field from overwriting the derived columns with nulls.
    """
    lake = _create_working_lake(spark, data_dir)
    run_silver(lake, [STRICT_EVENTS])
    return STRICT_EVENTS.rows(lake)


def silver_file_verdicts(
    spark: SparkSession, data_dir: str, endpoint: str = "EVENTS"
) -> DataFrame:
    """Validate each pending page as a whole, mark invalid ones as failed, and return the results with row counts."""
    return validate_pages(_create_working_lake(spark, data_dir), endpoint)


def silver_failure_causes(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Diagnose failed or pending pages and record the cause: invalid payload, storage corruption or transient error."""
    return diagnose_pages(_create_working_lake(spark, data_dir), endpoint)


def csv_exports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending CSV exports into the silver table and return it."""
    lake = _create_working_lake(spark, data_dir)
    run_silver(lake, [CSV_EXPORTS])
    return CSV_EXPORTS.rows(lake)


def parquet_exports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending Parquet exports, each read with its own schema, into the silver table and return it."""
    lake = _create_working_lake(spark, data_dir)
    run_silver(lake, [PARQUET_EXPORTS])
    return PARQUET_EXPORTS.rows(lake)


def other_endpoints_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending attraction and venue pages into separate tables and return their union."""
    lake = _create_working_lake(spark, data_dir)
    datasets = [ATTRACTIONS, VENUES]
    run_silver(lake, datasets)
    tables = (
        dataset.table(lake).read().select(lit(dataset.endpoint).alias("endpoint"), "*")
        for dataset in datasets
    )
    return reduce(DataFrame.union, tables)


def retry_batches_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry all batches requested by operators and return every job with its outcome."""
    lake = _create_working_lake(spark, data_dir)
    retry_run = recovery.retry_batches(
        lake, read_table(spark, data_dir, "retry_requests")
    )
    return (
        lake.ledger.read()
        .join(
            retry_run.requeued.select("ingestion_id", "silver_requeued"),
            "ingestion_id",
            "left",
        )
        .join(
            retry_run.silver.select("ingestion_id", "row_count"), "ingestion_id", "left"
        )
        .selectExpr(
            "ingestion_id",
            "batch_id",
            "coalesce(silver_requeued, false) AS requeued",
            "silver_status",
            "row_count AS rows_written",
            "error_msg IS NOT NULL AS has_error",
        )
    )


def retry_endpoint_run(
    spark: SparkSession, data_dir: str, endpoint: str = "events"
) -> DataFrame:
    """Retry all failed silver jobs for an endpoint and return its updated table."""
    lake = _create_working_lake(spark, data_dir)
    recovery.retry_endpoint(lake, endpoint)
    return get_endpoint_datasets(endpoint)[0].rows(lake)


def retry_in_order_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed event pages, replay any newer pages they would overwrite, and return the silver table."""
    lake = _create_working_lake(spark, data_dir)
    recovery.retry_in_order(lake)
    return EVENTS.rows(lake)


def store_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing and corrupt files from responses with a matching hash and return each file's outcome."""
    return recovery.repair_store(
        _create_working_lake(spark, data_dir),
        read_table(spark, data_dir, "api_responses"),
    )


def adopt_orphans_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register intact raw files missing from the ledger so that silver processes them, and return their jobs."""
    registered_jobs = recovery.adopt_stored_files(_create_working_lake(spark, data_dir))
    return registered_jobs.select(
        "content_hash",
        "source_system",
        "endpoint",
        "file_path",
        "created_at",
        "bronze_status",
        "silver_status",
    )


def restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release event jobs left processing by an interrupted run, finish both stages, and return the silver table."""
    lake = _create_working_lake(spark, data_dir)
    recovery.restart(lake, [EVENTS])
    return EVENTS.rows(lake)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from all landed event pages, e.g. after a change to the transform."""
    lake = _create_working_lake(spark, data_dir)
    rebuild_silver(lake, [EVENTS])
    return EVENTS.rows(lake)


def backfill_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all responses into a new lake one week at a time and return each run's metrics."""
    return backfill(
        Lake.working_copy(spark, data_dir), read_table(spark, data_dir, "api_responses")
    )


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two ingests of the same responses and a retry concurrently on one ledger, and return it with audit counts.

    The audit counts how many runs registered each job and completed each of its stages. No count exceeds one.
    """
    lake = _create_working_lake(spark, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    *ingest_runs, retry_run = run_concurrently(
        lake,
        {
            "scheduled ingest": lambda lake: ingest(lake, responses),
            "manual ingest": lambda lake: ingest(lake, responses),
            "retry": lambda lake: recovery.retry_endpoint(lake, EVENTS.endpoint),
        },
    ).values()
    jobs_by_metric = {
        "registrations": [run.bronze.added for run in ingest_runs],
        "bronze_completions": [
            jobs.filter("problem IS NULL")
            for run in ingest_runs
            for jobs in (run.bronze.added, run.bronze.retried)
        ],
        "silver_completions": [
            run.silver.filter("reason IS NULL") for run in (*ingest_runs, retry_run)
        ],
    }
    audit_dfs = (
        jobs.select("ingestion_id", lit(metric).alias("deed"))
        for metric in jobs_by_metric
        for jobs in jobs_by_metric[metric]
    )
    audit = (
        reduce(DataFrame.union, audit_dfs)
        .groupBy("ingestion_id")
        .pivot("deed", list(jobs_by_metric))
        .count()
    )
    ledger = lake.ledger.read().join(audit, "ingestion_id", "left")
    return ledger.select(
        "content_hash", "batch_id", "bronze_status", "silver_status", *jobs_by_metric
    ).fillna(0)
