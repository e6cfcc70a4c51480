"""Streaming jobs that each process all available data in an input table and then stop."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quaybook.plans.lake import Lake
from quaybook.schemas import EVENT_COLUMNS
from quaybook.sources.tables import stream_table, table_path
from quaybook.streaming import calls, fetches, ingest


def stream_bronze_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into bronze and return one row per content hash that was new to the ledger."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    existing_jobs = lake.ledger.read()
    ingest.start_landing(
        lake, stream_table(spark, data_dir, "api_responses")
    ).awaitTermination()
    return ingest.summarize_landed_contents(lake).join(
        existing_jobs, "content_hash", "left_anti"
    )


def stream_ingest_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of fetched event pages into a copy of the silver table and return the table."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    lake = replace(
        lake, seeds={**lake.seeds, "live_events": table_path(data_dir, "silver_events")}
    )
    ingest.start_event_merge(
        lake, stream_table(spark, data_dir, "api_responses")
    ).awaitTermination()
    return ingest.live_events(lake).read().select(*EVENT_COLUMNS)


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows into a new keyed table and return the table."""
    lake = Lake.working_copy(spark, data_dir)
    ingest.start_staging_merge(
        lake, stream_table(spark, data_dir, "staged_events")
    ).awaitTermination()
    return ingest.latest_staged_events(lake).read()


def stream_ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream worker calls, handling late and duplicate ones, and return the statuses of each job they reference."""
    lake = Lake.working_copy(spark, data_dir, "job_ledger")
    calls.start_status_monitor(
        lake, stream_table(spark, data_dir, "job_calls")
    ).awaitTermination()
    return calls.job_statuses(lake).read()


def stream_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses and return volume, failure, retry and late-arrival metrics per source and hour."""
    lake = Lake.working_copy(spark, data_dir)
    fetches.start_fetch_monitor(
        lake, stream_table(spark, data_dir, "api_responses")
    ).awaitTermination()
    return fetches.fetch_hours(lake).read()


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses and return each feed's current failure status and latest successful fetch."""
    lake = Lake.working_copy(spark, data_dir)
    fetches.start_feed_monitor(
        lake, stream_table(spark, data_dir, "api_responses")
    ).awaitTermination()
    return fetches.feed_statuses(lake).read()


def stream_stage_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream worker calls and return the outcome of each stage start: completed, failed or timed out."""
    lake = Lake.working_copy(spark, data_dir)
    calls.start_timeout_monitor(
        lake, stream_table(spark, data_dir, "job_calls")
    ).awaitTermination()
    return calls.stage_outcomes(lake).read()
