"""Backfill historical responses one week at a time."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, trunc

from quaybook.functions.times import utc_day
from quaybook.operators.joins import prefilter_by_batch_keys
from quaybook.plans.datasets import EVENTS
from quaybook.plans.ingest import ingest
from quaybook.plans.lake import Lake
from quaybook.runtime.scratch import save, scratch_scope
from quaybook.schemas import COMPLETED, DATE, FAILED, LONG, build_struct
from quaybook.storage.table import FIRST_VERSION, Snapshot

WEEKLY_RUN_SCHEMA = build_struct(
    week_start=DATE,
    responses=LONG,
    failed_fetches=LONG,
    new_files=LONG,
    duplicates=LONG,
    silver_completed=LONG,
    silver_failed=LONG,
    events_inserted=LONG,
    events_updated=LONG,
    table_rows=LONG,
)
_FINISHED_WEEK_SCHEMA = build_struct(WEEKLY_RUN_SCHEMA, table_version=LONG)


def backfill(lake: Lake, responses: DataFrame) -> DataFrame:
    """Ingest responses into a new lake in one run per week of `fetched_at`, oldest first, and report on each run.

    Each stored weekly report acts as a checkpoint, so a restarted backfill skips completed weeks.
    An invalid page that recurs in the history is validated only once. Responses are first written partitioned
    by week, so each run reads only its own partition regardless of the input layout.
    """
    reports = lake.table("backfill_weeks", _FINISHED_WEEK_SCHEMA, ["week_start"])
    events = EVENTS.table(lake)
    # Both collect() calls return only one row per calendar week.
    completed_weeks = sorted(
        reports.read().select("week_start", "table_rows", "table_version").collect()
    )
    prev_row_count, version = (
        completed_weeks[-1][1:] if completed_weeks else (0, FIRST_VERSION)
    )
    responses_with_week = responses.withColumn(
        "week_start", trunc(utc_day("fetched_at"), "week")
    )
    remaining = responses_with_week.filter(
        ~col("week_start").isin([week.week_start for week in completed_weeks])
    )
    with scratch_scope(lake.spark):
        partitioned = save(remaining, partition_by=["week_start"]).rows
        for week in sorted(_count_fetches_by_week(partitioned).collect()):
            ingest(
                lake,
                partitioned.filter(col("week_start") == week.week_start),
                requeue=False,
            )
            report = _build_weekly_report(
                lake, week, events.snapshot(version), prev_row_count
            )
            write_result = reports.append(
                report, size=F.max("table_rows"), version=F.max("table_version")
            )
            prev_row_count, version = (
                write_result.metrics["size"],
                write_result.metrics["version"],
            )
    return reports.read().select(*WEEKLY_RUN_SCHEMA.names)


def _count_fetches_by_week(responses: DataFrame) -> DataFrame:
    fetches = responses.select(
        "fetch_id", "week_start", isnull("body").alias("failed")
    ).distinct()
    return fetches.groupBy("week_start").agg(
        count("*").alias("responses"), count_if("failed").alias("failed")
    )


def _in_week(column: str, week_start: date) -> Column:
    """Build a plain timestamp range predicate for the week, so Parquet statistics can be used for data skipping."""
    start = datetime.combine(week_start, time(), UTC)
    return (col(column) >= lit(start)) & (col(column) < lit(start + timedelta(weeks=1)))


def _build_weekly_report(
    lake: Lake, week: Row, prev_snapshot: Snapshot, prev_row_count: int
) -> DataFrame:
    """Compute a week's metrics from its jobs and the rows added to the silver table since `prev_snapshot`.

    Metrics are read from the persisted tables, so they remain correct if the week was retried.
    """
    jobs = (
        lake.ledger.read()
        .filter(_in_week("created_at", week.week_start))
        .select("ingestion_id", "silver_status")
    )
    events = EVENTS.table(lake)
    snapshot = events.snapshot()
    written_keys = (
        events.read(snapshot.added_since(prev_snapshot))
        .join(jobs, "ingestion_id", "left_semi")
        .select(*events.key)
    )
    existing_keys = prefilter_by_batch_keys(
        written_keys, events.read(prev_snapshot), events.key
    ).select(*events.key, lit(True).alias("held"))
    changes = written_keys.join(existing_keys, events.key, "left").select(
        isnull("held").alias("inserted")
    )
    status = col("silver_status")
    inserted = col("inserted")
    return jobs.unionByName(changes, allowMissingColumns=True).agg(
        lit(week.week_start).alias("week_start"),
        lit(week.responses).cast("long").alias("responses"),
        lit(week.failed).cast("long").alias("failed_fetches"),
        count(status).alias("new_files"),
        (week.responses - week.failed - count(status)).alias("duplicates"),
        count_if(status == COMPLETED).alias("silver_completed"),
        count_if(status == FAILED).alias("silver_failed"),
        count_if(inserted).alias("events_inserted"),
        count_if(~inserted).alias("events_updated"),
        (prev_row_count + count_if(inserted)).alias("table_rows"),
        lit(snapshot.version).cast("long").alias("table_version"),
    )
