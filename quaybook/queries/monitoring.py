"""Reports, estimates and forecasts for monitoring the ingestion pipeline."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaybook.operators.hash_filter import build_filter, probe_filter
from quaybook.operators.payloads import count_fetches_by_hash, extract_fetch_metadata
from quaybook.plans.lake import Lake
from quaybook.plans.ledger import STALE_CLAIM_TIMEOUT
from quaybook.reports import estimates, fetches, forecasts, ledger
from quaybook.sources.tables import read_table, read_tables

# Default as-of timestamp of the input ledger snapshot. Jobs can override it.
LEDGER_SNAPSHOT_TIME = datetime(2026, 6, 1, tzinfo=UTC)


def ledger_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job counts by status and total bytes per source and endpoint, with subtotals."""
    return ledger.summarize_statuses(read_table(spark, data_dir, "job_ledger"))


def stage_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stage's run duration and throughput by source and month."""
    return ledger.summarize_stage_durations(read_table(spark, data_dir, "job_ledger"))


def stuck_jobs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LEDGER_SNAPSHOT_TIME,
    patience: timedelta = STALE_CLAIM_TIMEOUT,
) -> DataFrame:
    """Find processing stages that had exceeded the `patience` timeout at `as_of` and need a reset."""
    return ledger.find_stuck_stages(
        *read_tables(spark, data_dir, "job_ledger", "raw_objects"), as_of, patience
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of landed files that have not completed silver."""
    return ledger.compute_daily_backlog(read_table(spark, data_dir, "job_ledger"))


def peak_parallel_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak job concurrency per stage and day, for sizing workers and connections."""
    return ledger.compute_peak_concurrency(read_table(spark, data_dir, "job_ledger"))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed jobs by error pattern."""
    return ledger.categorize_errors(read_table(spark, data_dir, "job_ledger"))


def ledger_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows inconsistent with the bronze and silver state machines, with the rule each violates."""
    return ledger.find_rule_violations(read_table(spark, data_dir, "job_ledger"))


def duplicate_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate rate and bytes saved by deduplication per source and endpoint."""
    return fetches.compute_duplicate_rates(
        *read_tables(spark, data_dir, "api_responses", "job_ledger")
    )


def canonical_payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash canonicalized JSON responses so that whitespace or escaping differences do not count as new content."""
    return fetches.compute_canonical_hashes(
        read_table(spark, data_dir, "api_responses")
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed last responded and when its content last changed."""
    return fetches.compute_feed_freshness(
        *read_tables(spark, data_dir, "feeds", "api_responses")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive fetch failures per source, with their recovery times."""
    return fetches.find_outages(read_table(spark, data_dir, "api_responses"))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches of staged events and use them to estimate daily, weekly and cumulative distinct counts."""
    sketches = estimates.build_daily_event_sketches(
        read_table(spark, data_dir, "staged_events")
    )
    return estimates.estimate_distinct_events(
        Lake.working_copy(spark, data_dir).publish("daily_event_sketches", sketches)
    )


def approx_ledger_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of file size and latency to silver per source."""
    return estimates.estimate_ledger_quantiles(
        read_table(spark, data_dir, "job_ledger")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot event, venue and attraction keys in the staging table that could skew a merge."""
    return estimates.find_hot_keys(
        read_table(spark, data_dir, "staged_events"),
        ["event_id", "venue_id", "attraction_id"],
    )


def known_hash_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of ledger hashes and use only that filter to flag payloads that are definitely new."""
    jobs, responses = read_tables(spark, data_dir, "job_ledger", "api_responses")
    bloom_filter = Lake.working_copy(spark, data_dir).publish(
        "known_hashes", build_filter(jobs.select("content_hash"))
    )
    return probe_filter(
        bloom_filter, count_fetches_by_hash(extract_fetch_metadata(responses))
    )


def silver_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pending file's silver duration from its size, using a per-source model fitted on completed jobs."""
    jobs = read_table(spark, data_dir, "job_ledger")
    return forecasts.predict_durations(jobs, forecasts.fit_duration_models(jobs))


def silver_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train a silver failure model on jobs created before the cutoff, publish it, and score the later jobs."""
    jobs = read_table(spark, data_dir, "job_ledger")
    is_before_cutoff = col("created_at") < lit(cutoff)
    model = Lake.working_copy(spark, data_dir).publish(
        "failure_model", forecasts.fit_failure_model(jobs.filter(is_before_cutoff))
    )
    return forecasts.predict_failure_risks(jobs.filter(~is_before_cutoff), model)
